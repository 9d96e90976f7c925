from datetime import date, timedelta

import pytest

from quotemill import schemas
from quotemill.errors import QualityError
from quotemill.operators import serving
from quotemill.sources import catalog
from quotemill.sources.tables import Table
from tests.support.builders import (
    NEXT_RUN,
    RUN,
    bar_rows,
    make_bars_df,
    forecast_rows,
    make_df,
    metrics_row,
)


def write_pending_batch(warehouse, rows):
    spark = warehouse.spark
    symbols = {row["symbol"] for row in rows}
    warehouse.table(catalog.FORECAST_BATCH).overwrite(
        make_df(spark, schemas.FORECAST_BATCH, rows)
    )
    metrics_df = make_df(spark, schemas.BATCH_METRICS, map(metrics_row, symbols))
    warehouse.table(catalog.BATCH_METRICS).overwrite(metrics_df)


def test_plausibility_check_flags_diverging_forecast_from_first_step_over_limit(spark):
    rows = (
        row | {"pred_close": 2.0 ** row["horizon_day"]}
        for row in forecast_rows(steps=5)
    )
    batch_df = make_df(spark, schemas.FORECAST_BATCH, rows)
    bars_df = make_bars_df(spark, bar_rows([50, 2]))
    (check_result,) = serving.check_plausibility(batch_df, bars_df).collect()
    assert check_result == ("AAA", 2, 5, 1, 16, 3, 3, "implausible", False)
    serving.check_plausibility(batch_df, bars_df, limit=16, enforce=True)
    with pytest.raises(QualityError, match="implausible"):
        serving.check_plausibility(batch_df, bars_df, enforce=True)


@pytest.mark.parametrize(
    "steps, change, passes",
    [
        (30, {"pred_low_80": -1.0}, True),
        (30, {"pred_low_80": 1.0, "pred_high_80": 2.0}, True),
        (1, {"pred_close": 5.0}, True),
        (30, {"pred_close": 5.0}, False),
        (30, {"pred_high_80": None}, False),
        (30, {"pred_high_80": 1.0}, False),
    ],
)
def test_enforced_batch_check_raises_only_for_invalid_batches(
    spark, steps, change, passes
):
    rows = (row | change for row in forecast_rows("A", steps))
    batch_df = make_df(spark, schemas.FORECAST_BATCH, rows)
    metrics_df = make_df(spark, schemas.BATCH_METRICS, [metrics_row("A")])
    if passes:
        serving.check_batch(batch_df, metrics_df, enforce=True)
    else:
        with pytest.raises(QualityError):
            serving.check_batch(batch_df, metrics_df, enforce=True)


@pytest.mark.parametrize("hours, passed", [(24, True), (23, False)])
def test_freshness_check_fails_forecasts_older_than_max_age(spark, hours, passed):
    latest_df = serving.build_latest_rows(
        make_df(spark, schemas.FORECAST_BATCH, forecast_rows()), RUN
    )
    freshness_df = serving.check_freshness(
        latest_df,
        make_bars_df(spark, bar_rows([1, 2])),
        NEXT_RUN.clock,
        timedelta(hours=hours),
    )
    assert freshness_df.select("age_hours", "bars_since", "passed").collect() == [
        (24, 2, passed)
    ]
