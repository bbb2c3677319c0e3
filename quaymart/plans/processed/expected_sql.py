"""DuckDB reference queries for parsed records and the processed layer."""

from quaymart.plans.quality.expected_sql import FILE_FINDINGS
from quaymart.sources import expected_sql as lake
from quaymart.sources.delimited import LINEITEM_RECORDS, ORDER_RECORDS, RecordFormat


def _clean_text_sql(relation: str, *string_columns: str) -> str:
    replacements = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in string_columns
    )
    return f"SELECT * REPLACE ({replacements}) FROM {relation}"


PROCESSED_CUSTOMERS = _clean_text_sql(
    lake.CURRENT_CUSTOMERS,
    "c_name",
    "c_address",
    "c_phone",
    "c_mktsegment",
    "c_comment",
)
PROCESSED_SUPPLIERS = _clean_text_sql(
    lake.CURRENT_SUPPLIERS, "s_name", "s_address", "s_phone", "s_comment"
)
PROCESSED_PARTS = _clean_text_sql(
    lake.CURRENT_PARTS,
    "p_name",
    "p_mfgr",
    "p_brand",
    "p_type",
    "p_container",
    "p_comment",
)
PROCESSED_OFFERS = _clean_text_sql(lake.CURRENT_OFFERS, "ps_comment")
PROCESSED_ORDERS = _clean_text_sql(
    lake.CURRENT_ORDERS, "o_orderstatus", "o_orderpriority", "o_clerk", "o_comment"
)
PROCESSED_LINES = _clean_text_sql(
    lake.CURRENT_LINES,
    "l_returnflag",
    "l_linestatus",
    "l_shipinstruct",
    "l_shipmode",
    "l_comment",
)

_TYPE_CHECKS = {
    "bigint": "regexp_full_match({0}, '-?[0-9]{{1,18}}')",
    "double": r"regexp_full_match({0}, '-?[0-9]{{1,18}}(\.[0-9]+)?')",
    "date": "(length({0}) = 10 AND try_cast({0} AS DATE)::VARCHAR IS NOT DISTINCT FROM {0})",
    "string": "true",
}


def _parsed_records_sql(fmt: RecordFormat) -> str:
    fields = fmt.fields
    string_fields = ", ".join(
        f"nullif(trim(parts[{n}], ' '), '') AS {name}"
        for n, name in enumerate(fields, start=1)
    )
    types_ok = " AND ".join(
        f"({name} IS NULL OR {_TYPE_CHECKS[dtype].format(name)})"
        for name, dtype in fields.items()
    )
    has_null_key = " OR ".join(f"{name} IS NULL" for name in fmt.key)
    typed_fields = ", ".join(
        f"if(verdict = 'ok', try_cast({name} AS {dtype}), NULL) AS {name}"
        for name, dtype in fields.items()
    )
    return f"""
WITH split AS (SELECT *, string_split(record, '|') AS parts FROM landing_records WHERE entity = '{fmt.entity}'),
texts AS (SELECT file_name, line_no, parts, {string_fields} FROM split),
judged AS (
    SELECT *, CASE WHEN len(parts) <> {len(fields) + 1} OR parts[-1] <> '' THEN 'bad_shape'
                   WHEN NOT ({types_ok}) THEN 'bad_value' WHEN {has_null_key} THEN 'no_key' ELSE 'ok' END AS verdict
    FROM texts)
SELECT file_name, line_no, verdict, {typed_fields} FROM judged
"""


PARSED_ORDERS = _parsed_records_sql(ORDER_RECORDS)
PARSED_LINES = _parsed_records_sql(LINEITEM_RECORDS)

DELIVERY_RECONCILIATION = f"""
WITH verdicts AS (
    SELECT file_name, 'orders' AS entity, verdict FROM ({PARSED_ORDERS})
    UNION ALL SELECT file_name, 'lineitem', verdict FROM ({PARSED_LINES})),
copies AS (SELECT file_name, entity, file_name <> first_copy AS resent FROM ({FILE_FINDINGS}))
SELECT entity, count(DISTINCT file_name) AS file_count, count(DISTINCT file_name) FILTER (resent) AS resent_files,
       count(verdict) AS record_count, count(*) FILTER (resent) AS resent_records,
       count(*) FILTER (NOT resent AND verdict <> 'ok') AS rejected_records,
       count(*) FILTER (NOT resent AND verdict = 'ok') AS loaded_rows
FROM (VALUES ('orders'), ('lineitem')) AS entities(entity)
LEFT JOIN (FROM verdicts JOIN copies USING (file_name, entity)) USING (entity)
GROUP BY ALL
"""
