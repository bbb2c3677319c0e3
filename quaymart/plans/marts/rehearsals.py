"""Simulate a release using the lake's history: publish the reports as of an earlier date, then compare."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaymart.locations import Source, Target, open_with_empty_target
from quaymart.plans.marts.declarations import MARTS
from quaymart.plans.marts.preview import preview_release
from quaymart.plans.marts.publishing import get_or_build_reports


def rehearse_preview(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    since: date = date(2024, 10, 1)
) -> DataFrame:
    """Publish the reports from rows landed before `since`, then preview the changes from the remaining rows."""
    lake, warehouse = open_with_empty_target(spark, source, target)
    get_or_build_reports(MARTS, lake.landed(before=since), warehouse)
    return preview_release(spark, lake, warehouse)
