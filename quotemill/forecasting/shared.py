"""A global MLlib model trained on all symbols, so those with short histories get predictions."""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.forecasting.features import filter_eligible_series, with_model_inputs
from quotemill.forecasting.inputs import INPUTS, WARM_UP_BARS
from quotemill.forecasting.paths import floored
from quotemill.functions.windows import date_ordered_window
from quotemill.operators.checks import require_non_empty
from quotemill.schemas import BAR_KEY
from quotemill.sources.scratch import cached

MAX_RELATIVE_CHANGE = 0.5


def predict_with_shared_model(
    series: DataFrame,
    cutoff: date,
    estimator: Estimator | None = None,
    max_change: float | None = MAX_RELATIVE_CHANGE,
) -> DataFrame:
    """Train on rows whose target date is before ``cutoff`` and predict rows on or after it.

    Prices are normalised by each row's own price, which puts all symbols on the same scale without
    look-ahead bias. ``estimator`` can be any MLlib regressor that uses the default column names.

    Relative changes in labels and features are clipped to ``[-max_change, max_change]`` so that a
    few stock splits and bad prices do not dominate the fit. Pass None to disable clipping.
    """
    features = with_model_inputs(filter_eligible_series(series, min_bars=1))
    normalised_df = (
        features.withColumn("target_date", F.lead("date").over(date_ordered_window()))
        .filter(f"bar_number > {WARM_UP_BARS} AND target IS NOT NULL")
        .selectExpr(
            *BAR_KEY,
            "close",
            "target",
            "target_date",
            f"{_clip_expr('target / close - 1', max_change)} AS label",
            *(
                f"{_scale_invariant_expr(name, max_change)} AS {name}"
                for name in INPUTS
            ),
        )
    )
    assembler = VectorAssembler(inputCols=list(INPUTS), outputCol="features")
    assembled_df = assembler.transform(
        normalised_df.filter(F.col("target_date") < cutoff)
    )
    with cached(assembled_df.select("features", "label")) as training_df:
        require_non_empty(training_df, f"the bars before {cutoff}")
        model = (estimator or LinearRegression(regParam=0.001, solver="normal")).fit(
            training_df
        )
    predictions = model.transform(
        assembler.transform(normalised_df.filter(F.col("date") >= cutoff))
    )
    predicted_price = floored(F.expr("close * (1 + prediction)"))
    return predictions.select(*BAR_KEY, "target", predicted_price.alias("prediction"))


def _scale_invariant_expr(name: str, max_change: float | None) -> str:
    if name.startswith(("lag_close", "roll_mean")):
        return _clip_expr(f"{name} / adj_close - 1", max_change)
    if name.startswith("roll_std"):
        return _clip_expr(f"{name} / adj_close", max_change)
    return _clip_expr(name, max_change) if name.startswith("ret") else name


def _clip_expr(expr: str, max_change: float | None) -> str:
    return (
        expr
        if max_change is None
        else f"greatest(-{max_change}D, least({max_change}D, {expr}))"
    )
