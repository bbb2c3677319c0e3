"""Build all five reports in one run, or resume an incomplete run."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaymart.locations import Source, Target, open_locations
from quaymart.operators.frames import create_local_df, union_all
from quaymart.parallel import parallel_map
from quaymart.plans.marts import publishing
from quaymart.plans.marts.declarations import MARTS, Mart
from quaymart.sources.lake import Lake
from quaymart.storage import files
from quaymart.storage.warehouse import EXTERNAL, Warehouse

BUILT, KEPT, FAILED = "built", "kept", "failed"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """The result of one attempt to build a report."""

    mart: Mart
    status: str
    error: Exception | None = None


class RunState:
    """Progress of the latest run, persisted in the warehouse so that it survives a restart.

    Each outcome is tagged with its run ID, so a new run invalidates all earlier outcomes with a single write.
    """

    def __init__(self, warehouse: Warehouse, resume: bool):
        self._spark = warehouse.spark
        self._folder = warehouse.folder("last_run")
        run_id_path = files.join_uri(self._folder, "id")
        self._run_id = files.read_text_file(self._spark, run_id_path) if resume else ""
        if not self._run_id:
            self._run_id = uuid.uuid4().hex
            files.write_note(self._spark, run_id_path, self._run_id)

    def was_built(self, mart: Mart) -> bool:
        return (
            files.read_text_file(self._spark, files.join_uri(self._folder, mart.table))
            == f"{self._run_id} {BUILT}"
        )

    def add(self, outcome: Outcome) -> None:
        files.write_note(
            self._spark,
            files.join_uri(self._folder, outcome.mart.table),
            f"{self._run_id} {outcome.status}",
        )


def try_build_marts(
    lake: Lake, warehouse: Warehouse, resume: bool = False
) -> list[Outcome]:
    """Build and publish the reports in parallel. A failure in one does not stop the others.

    With `resume`, reports completed by the warehouse's latest run are not rebuilt.
    """
    run_state = RunState(warehouse, resume)

    def try_build_mart(mart: Mart) -> Outcome:
        try:
            if run_state.was_built(mart) and publishing.is_written(mart, warehouse):
                publishing.published(mart, lake, warehouse)
                return Outcome(mart, KEPT)
            publishing.build(mart, lake, warehouse)
            outcome = Outcome(mart, BUILT)
        except Exception as error:
            logger.error("report %s failed: %s", mart.table, error)
            outcome = Outcome(mart, FAILED, error)
        run_state.add(outcome)
        return outcome

    return parallel_map(lake.spark, MARTS, try_build_mart)


def raise_failures(outcomes: list[Outcome]) -> None:
    """Raise the errors of any failed reports as one `ExceptionGroup`."""
    failed = [outcome for outcome in outcomes if outcome.error is not None]
    if failed:
        table_names = ", ".join(outcome.mart.table for outcome in failed)
        raise ExceptionGroup(
            f"reports failed: {table_names}", [outcome.error for outcome in failed]
        )


def describe_outcomes(outcomes: list[Outcome], warehouse: Warehouse) -> DataFrame:
    """Return each report's outcome and current row count. The count is null if the table does not exist."""

    def describe_outcome(outcome: Outcome) -> tuple[str, str, int | None]:
        table = outcome.mart.table
        row_count = (
            warehouse.table(EXTERNAL, table).count()
            if warehouse.has_table(EXTERNAL, table)
            else None
        )
        return table, outcome.status, row_count

    rows = parallel_map(warehouse.spark, outcomes, describe_outcome)
    return create_local_df(
        warehouse.spark, rows, "table_name string, outcome string, row_count bigint"
    )


def run_all_marts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build and publish all five reports, and return a summary of the published tables.

    Raises if any report fails, but only after all five have been attempted.
    """
    lake, warehouse = open_locations(spark, source, target)
    raise_failures(try_build_marts(lake, warehouse))

    def summarise_mart(mart: Mart) -> DataFrame:
        table = warehouse.table(EXTERNAL, mart.table)
        folder = lit(mart.folder).alias("folder")
        column_count = lit(len(table.columns)).alias("column_count")
        return publishing.coverage(mart, table).select(
            "table_name", folder, column_count, "row_count", "counted"
        )

    return union_all(map(summarise_mart, MARTS))


def resume_marts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Resume the target's latest run, building only the reports that it did not publish."""
    lake, warehouse = open_locations(spark, source, target)
    outcomes = try_build_marts(lake, warehouse, resume=True)
    raise_failures(outcomes)
    return describe_outcomes(outcomes, warehouse)
