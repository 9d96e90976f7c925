"""Evaluate published forecasts against actual closes and against earlier forecasts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import to_utc_date
from quotemill.functions.numbers import (
    is_finite,
    mean_absolute_error,
    mean_absolute_percentage_error,
    percent_change,
    root_mean_squared_error,
)
from quotemill.operators.joins import join_summary, union_all
from quotemill.operators.quantiles import approx_quantiles
from quotemill.operators.serving import is_valid_forecast
from quotemill.schemas import BAR_KEY

MIN_SCORED_ROWS = 30


def score_forecasts(
    history: DataFrame, bars: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join valid forecasts to their bars, adding ``actual_close``, ``error`` and ``in_band``.

    ``bars`` may be a streaming DataFrame. Its ``extra_columns`` are passed through to the output.
    """
    closes = bars.selectExpr(
        "symbol", "date AS forecast_date", "close AS actual_close", *extra_columns
    )
    return closes.join(
        history.filter(is_valid_forecast()), ["symbol", "forecast_date"]
    ).selectExpr(
        "*",
        "actual_close - pred_close AS error",
        "actual_close BETWEEN pred_low_80 AND pred_high_80 AS in_band",
    )


def accuracy_by_horizon(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, MAPE and prediction interval coverage per model and horizon."""
    return (
        score_forecasts(history, bars)
        .groupBy("model_name", "horizon_day")
        .agg(
            F.count("*").alias("scored_rows"),
            mean_absolute_error("error").alias("mae"),
            root_mean_squared_error("error").alias("rmse"),
            mean_absolute_percentage_error("error", "actual_close").alias("mape_pct"),
            F.expr("100 * count_if(in_band) / count(*) AS coverage_pct"),
        )
    )


def relative_error_quantiles(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Estimate the 10%, 50% and 90% quantiles of ``error / pred_close`` per horizon."""
    errors = score_forecasts(history, bars).selectExpr(
        "horizon_day", "error / pred_close AS relative_error"
    )
    quantiles = {"q10": 0.1, "q50": 0.5, "q90": 0.9}
    return approx_quantiles(
        errors, "horizon_day", "relative_error", quantiles, "scored_rows"
    )


def calibrate_bands(
    batch: DataFrame,
    history: DataFrame,
    bars: DataFrame,
    min_scored_rows: int = MIN_SCORED_ROWS,
) -> DataFrame:
    """Return the batch's valid forecasts with 80% intervals calibrated on past errors per horizon.

    A model's own interval is based on one-step errors and is too narrow at longer horizons. It is
    kept, with ``is_calibrated`` false, at horizons with fewer than ``min_scored_rows`` scored rows.
    """
    error_quantiles = relative_error_quantiles(history, bars).filter(
        f"scored_rows >= {min_scored_rows}"
    )
    valid_forecasts = batch.filter(is_valid_forecast())
    return join_summary(
        valid_forecasts, error_quantiles, ["horizon_day"], "left"
    ).selectExpr(
        "symbol",
        "horizon_day",
        "forecast_date",
        "pred_close",
        "coalesce(pred_close * (1 + q10), pred_low_80) AS pred_low_80",
        "coalesce(pred_close * (1 + q90), pred_high_80) AS pred_high_80",
        "scored_rows IS NOT NULL AS is_calibrated",
    )


def get_previous_closes(symbol_dates: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each distinct symbol and date to the last close strictly before that date.

    Uses a union and a window, which is linear, whereas a range join would pair each date with every
    earlier bar. Dates without an earlier bar are dropped.
    """
    lookup_keys = (
        symbol_dates.select(*BAR_KEY).distinct().withColumn("is_bar", F.lit(False))
    )
    timeline = union_all(
        [lookup_keys, bars.selectExpr(*BAR_KEY, "true AS is_bar", "close")]
    )
    window = Window.partitionBy("symbol").orderBy("date", "is_bar")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        timeline.withColumn(
            "last_close", F.last("close", ignorenulls=True).over(window)
        )
        .filter("NOT is_bar AND last_close IS NOT NULL")
        .select(*BAR_KEY, "last_close")
    )


def skill_by_symbol(history: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare each symbol's MAE with a naive baseline: the last close before the publish date."""
    published = history.withColumn("date", to_utc_date("forecast_ts"))
    return (
        join_summary(
            score_forecasts(published, bars),
            get_previous_closes(published, bars),
            BAR_KEY,
        )
        .withColumn("naive_error", F.expr("actual_close - last_close"))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("scored_rows"),
            mean_absolute_error("error").alias("model_mae"),
            mean_absolute_error("naive_error").alias("naive_mae"),
            F.avg("cv_mae").alias("mean_cv_mae"),
        )
        .withColumn("mae_ratio", F.try_divide("model_mae", "naive_mae"))
    )


def compute_forecast_revisions(history: DataFrame) -> DataFrame:
    """Compute the change between consecutive predictions for each symbol and forecast date.

    Each window partition holds one row per horizon at which that date was predicted.
    """
    publish_window = Window.partitionBy("symbol", "forecast_date").orderBy(
        "forecast_ts", F.desc("horizon_day")
    )
    lag_columns = {
        f"previous_{name}": F.lag(name).over(publish_window)
        for name in ("horizon_day", "pred_close", "model_name")
    }
    return (
        history.filter(is_finite("pred_close"))
        .filter("pred_close > 0")
        .withColumns(lag_columns)
        .filter("previous_pred_close IS NOT NULL")
        .select(
            "symbol",
            "forecast_date",
            "horizon_day",
            "forecast_ts",
            "pred_close",
            "previous_horizon_day",
            "previous_pred_close",
            percent_change("pred_close", "previous_pred_close").alias("revision_pct"),
            F.expr("model_name != previous_model_name AS model_changed"),
        )
    )
