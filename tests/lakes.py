"""Build small test lakes. All rows are synthetic, and their data quality issues are intentional."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quaymart.sources import tables
from quaymart.sources.tables import ALL_TABLES, LANDING_RECORDS, Table

START = datetime(2023, 1, 1)

REGIONS = [{"r_regionkey": 0, "r_name": "NORTH"}, {"r_regionkey": 1, "r_name": "SOUTH"}]
NATIONS = [
    {"n_nationkey": 0, "n_name": "ARDEN", "n_regionkey": 0},
    {"n_nationkey": 1, "n_name": "BOREA", "n_regionkey": 0},
    {"n_nationkey": 2, "n_name": "ÉLAND", "n_regionkey": 1},
    {"n_nationkey": 3, "n_name": "DRIFT", "n_regionkey": None},
    {"n_nationkey": 4, "n_name": "ARDEN", "n_regionkey": 1},
    {"n_nationkey": 5, "n_name": "EMPTY", "n_regionkey": 1},
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def landing_time(days: float) -> datetime:
    """Return the landing timestamp `days` days after `START`."""
    return START + timedelta(days=days)


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def table_folder(root: Path | str, table: Table) -> Path:
    return (
        Path(root)
        / f"{table.name if table is LANDING_RECORDS else table.raw_name}.parquet"
    )


def land_rows(root: Path | str, table: Table, new_rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a table. Missing columns are null, except `landed_at`, which defaults to `START`."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in table.delivered_columns.items()
        ]
    )
    folder = table_folder(root, table)
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [{"landed_at": START, **row} for row in new_rows], schema
    )
    path = folder / f"part-{len(list(folder.iterdir())):04d}.parquet"
    # Write to a temporary file and rename it atomically so that a running stream never reads a partial file.
    temp_path = folder / ".landing"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(path)


def write_lake(root: Path, **content: Sequence[Mapping]) -> str:
    """Write a lake from rows keyed by table name. Nation and region have defaults; other omitted tables are empty."""
    content = {"region": REGIONS, "nation": NATIONS, **content}
    for table in ALL_TABLES:
        land_rows(root, table, content.get(table.name, []))
    return str(root)


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate tables with frequent nulls, duplicates, record versions, orphaned foreign keys, ties and skewed keys."""
    rng = random.Random(seed)

    def make_skewed_keys(count: int) -> list[int]:
        return [*range(-1, count), *[1] * (count // 2)]

    texts = [
        "plain",
        " padded ",
        "",
        "  ",
        "\ttab\t",
        "\N{NO-BREAK SPACE}",
        "line\nbreak",
        "🚢" * 300,
    ]
    amounts = [0.0, -12.5, 0.25, 3.0, 3.0, 10.0, 99.75, 1500.5]
    dates = [
        date(1970, 1, 1),
        date(2023, 1, 31),
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 12, 2),
    ]
    dates += [date(2024, 12, 1), date(2024, 10, 3), date(2025, 1, 1), date(2025, 1, 2)]
    date_strings = [
        *map(str, dates[1:]),
        "2024-2-9",
        " 2023-11-05\t",
        "2024-03-01T06:30:00",
        "2023",
        "2024-7",
    ]
    date_strings += [
        "",
        "n/a",
        "2023-02-30",
        "17.06.2022",
        "+2023-01-05",
        "12023-01-05",
    ]
    values_by_column = {
        "custkey": make_skewed_keys(30),
        "suppkey": make_skewed_keys(25),
        "partkey": make_skewed_keys(40),
        "orderkey": make_skewed_keys(150),
        "linenumber": range(1, 40),
        "nationkey": [0, 0, 1, 2, 3, 4, 99],
        "mktsegment": ["RETAIL", "retail", "RETAIL ", "TRADE", " "],
        "type": ["BOLT", "bolt", "NUT"],
        "container": ["BOX", "BAG", ""],
        "size": [0, 1, 7, 2_000_000_000],
        "availqty": [-5, 0, 2_000_000_000],
        "orderstatus": ["F", "O", "P", "f", " O", "X"],
        "orderpriority": ["1-HIGH", "1-HIGH", "1-HIGH", "2-LOW", "2-LOW "],
        "orderdate": dates,
        "shippriority": [0, 1],
        "quantity": [-3.0, 1.0, 25.0, 1e12],
        "discount": [0.0, 0.03125, 0.0625, 1.0, 5.0, -0.5],
        "tax": [0.0, 0.125],
        "returnflag": ["A", "R", "N", "r", "R "],
        "linestatus": ["O", "F", "o"],
        "shipmode": ["VAN", "van", "OCEAN", ""],
        **dict.fromkeys(
            ("acctbal", "retailprice", "supplycost", "totalprice", "extendedprice"),
            amounts,
        ),
        **dict.fromkeys(("shipdate", "commitdate", "receiptdate"), date_strings),
    }

    def generate_rows(table: Table, count: int) -> list[dict]:
        generated_rows = []
        for hour in rng.sample(range(24 * 800), count):
            row = {
                name: (
                    None
                    if rng.random() < 0.1
                    else rng.choice(values_by_column.get(name.partition("_")[2], texts))
                )
                for name in table.business_columns
            }
            generated_rows += [
                row | {"landed_at": landing_time(0) + timedelta(hours=hour)}
            ] * rng.choice([1, 1, 1, 2])
            if rng.random() < 0.1:
                generated_rows.append(
                    row
                    | {"landed_at": landing_time(70) + timedelta(hours=hour, minutes=1)}
                )
        rng.shuffle(generated_rows)
        return generated_rows

    row_counts = {
        "customer": 70,
        "supplier": 45,
        "part": 70,
        "partsupp": 110,
        "orders": 300,
        "lineitem": 900,
    }
    rows_by_table = {
        table.name: generate_rows(table, row_counts[table.name])
        for table in tables.INCREMENTAL_TABLES
    }
    return rows_by_table | {"landing_records": _generate_dirty_records(rng)}


def _generate_dirty_records(rng: random.Random) -> list[dict]:
    record_templates = {
        "orders": "7|8|F|10.50|2024-02-29|1-HIGH|desk|0|note",
        "lineitem": "7|1|2|3|4|5.5|0.05|0|A|F|2023-01-31|2000-02-29|2023-12-01|none|VAN|note",
        "misc": "7|8|F|10.50|2024-02-29|1-HIGH|desk|0|note",
    }
    dirty_values = [
        "",
        "  ",
        " 12 ",
        "\t1",
        "-0",
        "1.",
        ".5",
        "1,5",
        "1e3",
        "+1",
        "NULL",
        "9" * 18,
        "9" * 19,
        "a|b",
        "١٢",
    ]
    dirty_values += [
        "2023-02-29",
        "1900-02-29",
        "2023-04-31",
        "2023-1-05",
        " 2023-01-05 ",
        "x\n",
        "é" * 5000,
    ]
    generated_rows = []
    for file_index in range(12):
        entity = rng.choice(["orders", "orders", "lineitem", "lineitem", "misc"])
        records = []
        for _ in range(rng.choice([1, 60])):
            fields = record_templates[entity].split("|")
            fields[
                rng.choice([0, rng.randrange(len(fields)), rng.randrange(len(fields))])
            ] = rng.choice(dirty_values)
            records.append(
                rng.choice(
                    [
                        "|".join(fields) + terminator
                        for terminator in ("|",) * 8 + ("", "| ", "|\n")
                    ]
                    + [""]
                )
            )
        for file_name in [
            f"{entity}/{file_index}.tbl",
            f"{entity}/{file_index}-again.tbl",
        ][: rng.choice([1, 2])]:
            generated_rows += rows(
                "file_name line_no entity record landed_at",
                *(
                    (
                        file_name,
                        line_no,
                        entity,
                        record,
                        landing_time(file_index // 3 + line_no / 40),
                    )
                    for line_no, record in enumerate(records, 1)
                ),
            )
    return generated_rows
