"""Test that the models outperform simple baselines on held-out line items, without label leakage."""

import math
from statistics import fmean

import pytest
from pyspark.sql.functions import col, when, year

from quaymart import Lake
from quaymart.functions.dates import parse_day
from quaymart.plans.models.delivery_days import delivery_days_model
from quaymart.plans.models.return_risk import return_risk_model
from quaymart.sources.expected_sql import CURRENT_LINES
from quaymart.sources.tables import LINEITEM
from tests.comparing import assert_same_rows, query
from tests.lakes import rows

LINES = f"""(SELECT *, l_receiptdate - l_shipdate AS days_taken,
                    CASE l_returnflag WHEN 'R' THEN true WHEN 'A' THEN false END AS returned FROM {CURRENT_LINES})"""
TRAIN_LINES = f"{LINES} WHERE l_shipdate < DATE '2024-01-01'"
TEST_LINES = f"{LINES} WHERE l_shipdate >= DATE '2024-01-01'"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_delivery_days_model_beats_ship_mode_median_baseline(spark, sample_data, scale):
    lake = str(sample_data / scale)
    medians = dict(
        query(
            lake,
            f"SELECT l_shipmode, median(days_taken) FROM {TRAIN_LINES} AND days_taken >= 0 GROUP BY 1",
        )
    )
    [(medians[None],)] = query(
        lake, f"SELECT median(days_taken) FROM {TRAIN_LINES} AND days_taken >= 0"
    )
    test_rows = query(
        lake, f"SELECT l_shipmode, days_taken FROM {TEST_LINES} AND days_taken >= 0"
    )
    baseline_mae = fmean(
        abs(days - medians.get(ship_mode, medians[None]))
        for ship_mode, days in test_rows
    )

    predictions = delivery_days_model(spark, lake).filter("actual_days >= 0").collect()
    assert len(predictions) == len(test_rows)
    assert (
        fmean(abs(row.actual_days - row.predicted_days) for row in predictions)
        <= 0.95 * baseline_mae
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_risk_model_beats_overall_return_rate_baseline(
    spark, sample_data, scale
):
    def log_loss(returned: bool, probability: float) -> float:
        return -math.log(probability if returned else 1 - probability)

    lake = str(sample_data / scale)
    [(return_rate,)] = query(lake, f"SELECT avg(returned::INT) FROM {TRAIN_LINES}")
    labeled_rows = (
        return_risk_model(spark, lake).filter("returned IS NOT NULL").collect()
    )
    baseline_loss = fmean(log_loss(row.returned, return_rate) for row in labeled_rows)
    assert (
        fmean(log_loss(row.returned, row.return_probability) for row in labeled_rows)
        <= 0.99 * baseline_loss
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("history", ["awkward", "one outcome", "none"])
def test_every_holdout_row_gets_a_valid_prediction(
    spark, awkward_lake, make_lake, history
):
    lines = rows(
        "l_orderkey l_linenumber l_shipdate l_receiptdate l_returnflag",
        (1, 1, "2024-01-01", None, None),
        (1, 2, "2023-12-31", "2024-01-02", "A"),
    )
    lake = (
        awkward_lake
        if history == "awkward"
        else make_lake(lineitem=lines[:1] if history == "none" else lines)
    )

    delivery_rows = delivery_days_model(spark, lake).collect()
    actual_days = query(
        lake, f"SELECT l_orderkey, l_linenumber, days_taken FROM {TEST_LINES}"
    )
    assert_same_rows((row[:3] for row in delivery_rows), actual_days)
    assert all(0 <= row.predicted_days < math.inf for row in delivery_rows)

    risk_rows = return_risk_model(spark, lake).collect()
    assert_same_rows(
        (row[:3] for row in risk_rows),
        query(lake, f"SELECT l_orderkey, l_linenumber, returned FROM {TEST_LINES}"),
    )
    assert all(0 < row.return_probability < 1 for row in risk_rows)


@pytest.mark.parametrize(
    ("model", "answer", "other_value"),
    [
        (delivery_days_model, "l_receiptdate", "2030-01-01"),
        (return_risk_model, "l_returnflag", "R"),
    ],
    ids=["delivery", "returns"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_lake, tmp_path, model, answer, other_value
):
    def get_predictions(source) -> dict:
        return {
            (order_key, line_no): prediction
            for order_key, line_no, _, prediction in model(spark, source).collect()
        }

    lake = Lake(spark, sample_lake)
    altered_label = when(
        year(parse_day(col("l_shipdate"))) >= 2024, other_value
    ).otherwise(col(answer))
    lake.stored(LINEITEM).withColumn(answer, altered_label).write.parquet(
        str(tmp_path / "lines")
    )
    assert get_predictions(
        lake.with_locations(lineitem=str(tmp_path / "lines"))
    ) == pytest.approx(get_predictions(lake))
