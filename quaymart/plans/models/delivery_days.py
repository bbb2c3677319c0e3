"""Predict the number of days from shipment to receipt for each line item.

The model is additive: the global mean plus effects for ship mode, supplier and quantity. Effects are stored as
DataFrames and applied with joins, so the model scales to any number of suppliers.
"""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    try_divide,
    zeroifnull,
)

from quaymart.functions.dates import delivery_days
from quaymart.locations import Source, open_lake
from quaymart.operators.joins import lookup_join
from quaymart.plans.models.features import quantity_band, ship_mode
from quaymart.sources.tables import LINEITEM
from quaymart.storage.files import materialize

# Shrinkage per feature, most predictive first: the sample size at which an effect gets half its full weight.
# Effects of rare values shrink towards zero, and unseen values have no effect.
_SHRINKAGE = {"mode": 0.25, "l_suppkey": 2.0, "quantity_band": 20.0}


@dataclass(frozen=True)
class DeliveryModel:
    """The mean delivery time, plus one lookup table per feature mapping each value to its `effect` in days."""

    mean_days: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, line_items: DataFrame) -> "DeliveryModel":
        """Fit on line items with the features and `actual_days`. Effects are fitted sequentially on the residuals."""
        agg_exprs = count("*").alias("lines"), F.sum("actual_days").alias("days")
        group_totals = materialize(
            line_items.groupBy(*_SHRINKAGE).agg(*agg_exprs), "delivery-cells"
        )
        model = cls(
            group_totals.agg(try_divide(F.sum("days"), F.sum("lines"))).first()[0]
            or 0.0,
            {},
        )
        residual_sum = F.sum(col("days") - col("lines") * col("estimate"))
        for feature, shrinkage in _SHRINKAGE.items():
            effect = (residual_sum / (F.sum("lines") + shrinkage)).alias("effect")
            effect_df = materialize(
                model._estimate(group_totals).groupBy(feature).agg(effect),
                "delivery-effect",
            )
            model = replace(model, effects=model.effects | {feature: effect_df})
        return model

    def predict(self, line_items: DataFrame) -> DataFrame:
        """Add `predicted_days`, which is never null or negative."""
        return (
            self._estimate(line_items)
            .withColumn("predicted_days", greatest("estimate", lit(0.0)))
            .drop("estimate")
        )

    def _estimate(self, df: DataFrame) -> DataFrame:
        estimated_df = df.withColumn("estimate", lit(self.mean_days))
        for feature, effect_df in self.effects.items():
            joined_df = lookup_join(
                estimated_df, effect_df, feature, "left", keys_like=df
            )
            estimated_df = joined_df.withColumn(
                "estimate", col("estimate") + zeroifnull("effect")
            ).drop("effect")
        return estimated_df


def delivery_days_model(
    spark: SparkSession, source: Source, *, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on current line items shipped before `cutoff`, and predict delivery days for those shipped on or after it."""
    line_items = open_lake(spark, source).current_values(
        LINEITEM,
        "l_suppkey",
        "l_shipdate",
        mode=ship_mode(),
        quantity_band=quantity_band(),
        actual_days=delivery_days(),
    )
    line_items = materialize(
        line_items.filter(isnotnull("l_shipdate")), "delivery-features"
    )
    before_cutoff = col("l_shipdate") < lit(cutoff)
    model = DeliveryModel.fit(
        line_items.filter(before_cutoff & (col("actual_days") >= 0))
    )
    return model.predict(line_items.filter(~before_cutoff)).select(
        *LINEITEM.key, "actual_days", "predicted_days"
    )
