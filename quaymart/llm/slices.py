"""Salt skewed groups, splitting those too large for one task into slices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from quaymart.llm.corpus import store
from quaymart.operators.joins import lookup_join


class Slices:
    """Slice (salt bucket) counts per group of `rows`, where `load` is the fraction of a slice's capacity a row uses."""

    def __init__(self, rows: DataFrame, key: Sequence[str], load: Column):
        self._key = list(key)
        slice_counts = rows.groupBy(self._key).agg(
            least(ceil(F.sum(load)), count("*")).alias("slices")
        )
        self._oversized = store(slice_counts.filter(col("slices") > 1), "slices")

    def oversized(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose group needs more than one slice."""
        return lookup_join(rows, self._oversized, self._key, "left_semi")

    def deal(self, rows: DataFrame, by: str, slice_col: str = "slice") -> DataFrame:
        """Assign each row to one slice of its group by hashing the `by` column."""
        return self._numbered(
            rows, slice_col, zeroifnull(pmod(xxhash64(by, lit("slice")), "slices"))
        )

    def repeat(self, rows: DataFrame, slice_col: str = "slice") -> DataFrame:
        """Replicate each row to every slice of its group."""
        return self._numbered(
            rows, slice_col, explode(sequence(lit(0), zeroifnull(col("slices") - 1)))
        )

    def _numbered(self, rows: DataFrame, slice_col: str, slice_id: Column) -> DataFrame:
        return lookup_join(rows, self._oversized, self._key, "left").select(
            *rows.columns, slice_id.alias(slice_col)
        )
