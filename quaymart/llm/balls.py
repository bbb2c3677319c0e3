"""Link dense groups of near duplicates without pairwise comparisons.

Both similarity measures used by the joins derive from a metric, so by the triangle inequality, nodes within half the
distance threshold of a common centre are all linked. Members of such a metric ball are only compared with nodes outside
it, which keeps the work linear even if it holds a third of the corpus. A ball's id is the id of its centre node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quaymart.llm.corpus import store
from quaymart.operators.joins import lookup_join

NO_BALL = -1


class Balls:
    """Metric ball membership, built from a DataFrame with the columns `node`, `ball` and `copies`."""

    def __init__(self, members: DataFrame):
        self._members = store(members.select("node", "ball", "copies"), "ball-members")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a `ball` column with the ball id of each row's `node`, or `NO_BALL` if it has none."""
        return lookup_join(df, self._members.drop("copies"), "node", "left").fillna(
            {"ball": NO_BALL}
        )

    def face(
        self, df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Replicate each row from `mark` for `NO_BALL` and for every other ball that shares its join key in `other_df`.

        The row's ball is renamed to `own_ball`, and `ball` holds the ball to compare it against.
        """
        keyed_members = lookup_join(
            other_df.select(*join_keys, "node"), self._members.drop("copies"), "node"
        )
        balls_by_key = store(keyed_members.drop("node").distinct(), "balls-met")
        df = df.withColumnRenamed("ball", "own_ball")
        cross_ball_df = lookup_join(df, balls_by_key, join_keys).filter(
            col("ball") != col("own_ball")
        )
        return cross_ball_df.unionByName(df.withColumn("ball", lit(NO_BALL)))

    def link_summaries(self) -> DataFrame:
        """Return `LINK_SUMMARY_SCHEMA` rows for the links within each ball."""
        totals = self._members.groupBy("ball").agg(F.sum("copies").alias("total"))
        return lookup_join(self._members, totals, "ball").selectExpr(
            "node", "ball AS root", "total - copies AS links"
        )
