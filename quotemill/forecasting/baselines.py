"""Fixed-weight baseline predictors that provide benchmark errors for the trained models."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.forecasting.features import (
    ValidationConfig,
    filter_eligible_series,
    build_training_rows,
)
from quotemill.forecasting.inputs import PRICE_FLOOR, ROLLING_WINDOWS, WARM_UP_BARS
from quotemill.forecasting.paths import series_ends
from quotemill.forecasting.scoring import score_models, with_band, with_selection
from quotemill.functions.numbers import mean_absolute_error, root_mean_squared_error
from quotemill.functions.windows import date_ordered_window
from quotemill.operators.sessions import DEFAULT_HORIZON, future_sessions

Baseline = Mapping[str, float]
"""Feature weights for a weighted sum. Each feature is a mean of previous prices."""

BLEND: Baseline = {"lag_close_1": 0.5, "roll_mean_20": 0.5}
BASELINES: Mapping[str, Baseline] = {
    "lag_close_1": {"lag_close_1": 1.0},
    "roll_mean_5": {"roll_mean_5": 1.0},
    "blend": BLEND,
}
# Errors within this tolerance are ties: on a constant series, predictors differ only by rounding.
TIE_TOLERANCE = 1e-9

_INPUT_WINDOW_SIZES = {
    "lag_close_1": 1,
    **{f"roll_mean_{n}": n for n in ROLLING_WINDOWS},
}


def evaluate_baselines(
    training_df: DataFrame, baselines: Mapping[str, Baseline] = BASELINES
) -> DataFrame:
    """Compute error metrics and prediction intervals per baseline and symbol on validation rows."""
    stack_args = ", ".join(
        f"'{name}', "
        + " + ".join(f"{weight}D * {column}" for column, weight in baseline.items())
        for name, baseline in baselines.items()
    )
    residuals = (
        training_df.filter("fold IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(baselines)}, {stack_args}) AS (model_name, prediction)"
        )
        .withColumn("residual", F.expr("target - prediction"))
    )
    return with_selection(score_models(residuals), list(baselines), TIE_TOLERANCE)


def predict_baseline_path(prices_col: str, baseline: Baseline, horizon: int) -> Column:
    """Recursively predict the ``horizon`` prices after the ``prices_col`` array, oldest first."""
    weighted_means = (
        f"{weight}D * (aggregate(slice(known, {-n - 1}, {n}), 0D, (total, p) -> total + p) / {n})"
        for n, weight in (
            (_INPUT_WINDOW_SIZES[name], weight) for name, weight in baseline.items()
        )
    )
    prediction_expr = f"greatest({' + '.join(weighted_means)}, {PRICE_FLOOR}D)"
    return F.expr(f"""aggregate(
            sequence(1, {horizon}),
            cast({prices_col} AS array<double>),
            (known, step) -> array_append(known, {prediction_expr}),
            known -> slice(known, {-horizon}, {horizon})
        )""")


def forecast_with_baseline(
    series: DataFrame,
    holidays: DataFrame,
    baseline: Baseline = BLEND,
    horizon: int = DEFAULT_HORIZON,
    validation: ValidationConfig = ValidationConfig(),
) -> DataFrame:
    """Forecast eligible symbols with one baseline, with prediction intervals from its residuals."""
    scores = evaluate_baselines(
        build_training_rows(series, validation), {"baseline": baseline}
    )
    paths = series_ends(series).select(
        "symbol", F.posexplode(predict_baseline_path("prices", baseline, horizon))
    )
    forecasts = (
        paths.selectExpr("symbol", "pos + 1L AS horizon_day", "col AS pred_close")
        .join(future_sessions(series, holidays, horizon), ["symbol", "horizon_day"])
        .select("symbol", "horizon_day", "forecast_date", "pred_close")
    )
    return with_band(forecasts, scores.filter("selected")).drop("model_name")


def walk_forward_backtest(
    series: DataFrame,
    baseline: Baseline = BLEND,
    horizon: int = DEFAULT_HORIZON,
    validation: ValidationConfig = ValidationConfig(),
) -> DataFrame:
    """Forecast from every historical month end and return error metrics per symbol and horizon.

    Each forecast origin slices its window from a per-symbol array of bars. This avoids joining a
    bar to every origin that uses it, so the whole backtest needs only one shuffle.
    """
    lookback = 1 + max(_INPUT_WINDOW_SIZES[name] for name in baseline)
    is_month_end = F.lead("date").over(date_ordered_window()) > F.last_day("date")
    histories = (
        filter_eligible_series(series, validation.min_bars)
        .withColumn("is_origin", is_month_end & (F.col("bar_number") > WARM_UP_BARS))
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bar_number, adj_close, close))) AS bars"
            ),
            F.expr("collect_list(if(is_origin, bar_number, NULL)) AS origins"),
        )
    )
    origins = histories.selectExpr(
        "symbol",
        f"""inline(transform(origins, origin -> struct(
            slice(bars, origin - {lookback - 1}, {lookback}).adj_close AS prices,
            slice(bars, origin + 1, {horizon}).close AS actuals
        )))""",
    )
    predictions = predict_baseline_path("prices", baseline, horizon)
    errors = F.zip_with(
        "actuals", predictions, lambda actual, predicted: actual - predicted
    )
    return (
        origins.select("symbol", F.posexplode(errors).alias("step", "error"))
        .filter("error IS NOT NULL")
        .groupBy("symbol", F.expr("step + 1L AS horizon_day"))
        .agg(
            F.count("*").alias("origin_count"),
            mean_absolute_error("error").alias("mae"),
            root_mean_squared_error("error").alias("rmse"),
        )
    )
