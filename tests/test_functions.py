import math
import random
import re
import statistics
from datetime import date

from pyspark.sql.functions import col

from quaymart.functions.aggregates import sketched_median
from quaymart.functions.dates import parse_day
from quaymart.functions.hashing import row_hash
from quaymart.functions.numbers import magnitude_bucket
from quaymart.functions.text import tidy
from quaymart.operators.frames import create_local_df


def evaluate(spark, function, inputs, data_type="string") -> dict:
    df = create_local_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


def test_parse_day_parses_valid_date_strings(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2023-1-5": date(2023, 1, 5),
        "\t 2023-01-05\r\n": date(2023, 1, 5),
        " 2023-1-05": date(2023, 1, 5),
        "2023-01-5 ": date(2023, 1, 5),
        "2023-01-05 23:59:59": date(2023, 1, 5),
        "2023-01-05T06:30:00.250+09:00": date(2023, 1, 5),
        "2023-7": date(2023, 7, 1),
        "2023": date(2023, 1, 1),
    }
    assert evaluate(spark, parse_day, expected) == expected


def test_parse_day_returns_null_for_invalid_date_strings(spark):
    # Synthetic, deliberately malformed date strings.
    texts = [
        None,
        "",
        "n/a",
        "2023-02-30",
        "2023-13-01",
        "17.06.2022",
        "20230105",
        "0000-00-00",
        "0000-01-01",
    ]
    texts += [
        "+2023-1-05",
        "12023-1-05",
        "2023-01-5T",
        "2023-1-5 x",
        "2023-01 10:00",
        "\N{NO-BREAK SPACE}2023-01-05",
    ]
    assert evaluate(spark, parse_day, texts) == dict.fromkeys(texts)


def test_parse_day_matches_reference_on_fuzzed_strings(spark):
    def reference_parse_day(text: str) -> date | None:
        match = re.fullmatch(
            r"\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T]\d.*)?)?)?\s*", text, re.ASCII
        )
        try:
            return match and date(*map(int, match.groups("1")))
        except ValueError:
            return None

    # Fuzz valid dates with two random single-character edits (substitution, insertion or deletion).
    rng, texts = random.Random(9), set()
    for _ in range(30_000):
        text = rng.choice(
            ["2023-01-05", "2023-1-5", "2024-2-29", "0987-11-3", "2023-12"]
        )
        for _ in range(2):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*"019 -T+x\t\x01\x7fé", ""])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)
    assert evaluate(spark, parse_day, texts) == {
        text: reference_parse_day(text) for text in texts
    }


def test_sketched_median_returns_lower_median(spark):
    rng = random.Random(10)
    values = [-math.inf, -1e-7, 0.0, 0.1 + 0.2, 5.0, 1e300]
    groups = {group: rng.choices(values, k=rng.randrange(8)) for group in range(200)}
    rows = [
        (group, value)
        for group, samples in groups.items()
        for value in [*samples, None]
    ]
    medians_df = (
        create_local_df(spark, rows, "id int, value double")
        .groupBy("id")
        .agg(sketched_median("value"))
    )
    assert dict(medians_df.collect()) == {
        group: statistics.median_low(samples or [None])
        for group, samples in groups.items()
    }


def test_tidy_trims_only_leading_and_trailing_ascii_spaces(spark):
    expected = {
        " a  b ": "a  b",
        "   ": None,
        "": None,
        None: None,
        "\ta\n": "\ta\n",
        " \xa0 ": "\xa0",
    }
    assert evaluate(spark, tidy, expected) == expected


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [("x", None), (None, "x"), ("x", ""), ("", "x")], "a string, b string"
    )
    assert df.select(row_hash(["a", "b"])).distinct().count() == 4


def test_magnitude_bucket_is_monotonic(spark):
    values = [-(2**63), -1000, -1, 0, 1, 2, 10**9, 10**9 + 1, 2**63 - 1]
    bucket_by_value = evaluate(
        spark, lambda value: magnitude_bucket(value, 64), values, "bigint"
    )
    buckets = [bucket_by_value[value] for value in values]
    assert buckets == sorted(buckets)
    assert buckets[-1] - buckets[0] < 88 * 64
