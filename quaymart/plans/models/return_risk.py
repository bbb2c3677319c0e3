"""Predict line item returns using logistic regression on lateness, discount and ship mode."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    when,
    zeroifnull,
)

from quaymart.locations import Source, open_lake
from quaymart.operators.frames import create_local_df, union_all
from quaymart.plans.models.features import discount_percent, ship_mode
from quaymart.sources.tables import LINEITEM
from quaymart.storage.files import materialize

FEATURES = ("mode", "days_late", "lateness_unknown", "discount", "discount_unknown")

# Cap lateness at two months: larger values more likely reflect a bad date than a real delay.
_MAX_DAYS_LATE = 60
_MIN_PROBABILITY = 1e-4


def return_risk_model(
    spark: SparkSession, source: Source, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on accepted and returned line items shipped before `cutoff`; score all current ones shipped on or after it."""
    return_flag = col("l_returnflag")
    line_items = open_lake(spark, source).current_values(
        LINEITEM,
        "l_shipdate",
        returned=when(return_flag.isin("A", "R"), return_flag == "R"),
        **return_features()
    )
    line_items = materialize(
        line_items.filter(isnotnull("l_shipdate")), "return-features"
    )
    before_cutoff = col("l_shipdate") < lit(cutoff)
    model = fit_return_model(line_items.filter(before_cutoff & isnotnull("returned")))
    return score_returns(model, line_items.filter(~before_cutoff)).select(
        *LINEITEM.key, "returned", "return_probability"
    )


def return_features() -> dict[str, Column]:
    """Build the column expressions for `FEATURES`. Early deliveries are treated as on time."""
    lateness = datediff("l_receiptdate", "l_commitdate")
    return {
        "mode": ship_mode(),
        "days_late": least(greatest(lateness, lit(0)), lit(_MAX_DAYS_LATE)),
        "lateness_unknown": lateness.isNull().cast("int"),
        "discount": zeroifnull(discount_percent()),
        "discount_unknown": discount_percent().isNull().cast("int"),
    }


def fit_return_model(line_items: DataFrame) -> PipelineModel:
    """Fit on line items with the `FEATURES` columns and a non-null `returned` label.

    The features are discrete, so identical examples are pre-aggregated into counts. The fit is unchanged, and the
    optimiser iterates over a few thousand weighted rows instead of the full training set. One row with null features
    per class acts as a prior, which keeps the fit defined when the training set is empty or has only one class.
    """
    weighted_df = line_items.groupBy(
        *FEATURES, col("returned").cast("double").alias("label")
    ).count()
    prior_df = create_local_df(
        line_items.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES),
            categoricalCols=["mode"],
            outputCol="features",
            numFeatures=1 << 12,
        ),
        LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        materialize(union_all([weighted_df, prior_df]), "return-history")
    )


def score_returns(model: PipelineModel, line_items: DataFrame) -> DataFrame:
    """Add `return_probability`, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped_probability = least(
        greatest(probability, lit(_MIN_PROBABILITY)), lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(line_items).select(
        *line_items.columns, clipped_probability.alias("return_probability")
    )
