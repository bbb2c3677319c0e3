"""Validate the codes, dates and amounts that the reports rely on."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from quaymart.functions.dates import parse_day
from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import aggregate_rows, union_all
from quaymart.plans.marts.lineitems import RETURN_FLAGS
from quaymart.plans.marts.orders import ORDER_STATUSES
from quaymart.sources.tables import LINEITEM, ORDERS, PART, PARTSUPP


class Rule(NamedTuple):
    """A row-level data quality rule. Rows where the condition is null are skipped."""

    name: str
    holds: Column


def validate_raw_values(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Count the checked and failed raw rows for each rule. Each table is scanned once."""
    lake, warehouse = open_locations(spark, source, target)
    ship_date, receipt_date = (
        col(name).cast("string") for name in ("l_shipdate", "l_receiptdate")
    )
    lines = lake.stored(LINEITEM).withColumns(
        {"ship_day": parse_day(ship_date), "receipt_day": parse_day(receipt_date)}
    )
    findings = [
        check_rules(
            lake.stored(ORDERS),
            Rule("order_status", col("o_orderstatus").isin(*ORDER_STATUSES)),
            Rule("order_price", col("o_totalprice") >= 0),
        ),
        check_rules(
            lines,
            Rule("return_flag", col("l_returnflag").isin(*RETURN_FLAGS)),
            Rule("line_price", col("l_extendedprice") >= 0),
            Rule("discount", col("l_discount").between(0, 1)),
            Rule("ship_date", when(ship_date.isNotNull(), isnotnull("ship_day"))),
            Rule(
                "receipt_date", when(receipt_date.isNotNull(), isnotnull("receipt_day"))
            ),
            Rule("receipt_order", col("receipt_day") >= col("ship_day")),
        ),
        check_rules(lake.stored(PART), Rule("part_size", col("p_size") >= 1)),
        check_rules(
            lake.stored(PARTSUPP), Rule("supply_cost", col("ps_supplycost") >= 0)
        ),
    ]
    return warehouse.write(union_all(findings), "validation", "values")


def check_rules(df: DataFrame, *rules: Rule) -> DataFrame:
    """Return one row per rule with its `rule_name`, `checked_rows` and `failed_rows`."""
    results = df.select(*(condition.alias(name) for name, condition in rules))
    counts = (
        {
            "rule_name": lit(name),
            "checked_rows": count(name),
            "failed_rows": count_if(~col(name)),
        }
        for name in results.columns
    )
    return aggregate_rows(results, counts)
