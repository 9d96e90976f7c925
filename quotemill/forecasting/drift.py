"""Model drift detection: evaluate stored models on bars that arrived after training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.forecasting import tasks
from quotemill.forecasting.features import filter_eligible_series, with_model_inputs
from quotemill.forecasting.inputs import INPUTS, WARM_UP_BARS
from quotemill.forecasting.training import run_in_tasks, with_own_model
from quotemill.functions.numbers import mean_absolute_error
from quotemill.functions.windows import date_ordered_window

DRIFT_THRESHOLD = 2.0


def detect_model_drift(
    models: DataFrame, series: DataFrame, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Score each model's next-close predictions on bars dated on or after ``trained_through``.

    A model needs retraining if its MAE exceeds ``threshold`` times its cross-validation MAE. Models
    with no bars to score, or with an ineligible series, get 0 ``scored_rows`` and null metrics.
    """
    model_metadata = models.drop(*schemas.MODEL_PARAMETERS.names)
    scoring_inputs = with_own_model(
        _collect_scoring_rows(series, model_metadata), models
    )
    errors = run_in_tasks(scoring_inputs, tasks.one_step_errors, schemas.MODEL_ERRORS)
    return (
        model_metadata.join(errors, "symbol", "left")
        .groupBy("symbol", "model_name", "trained_through", "cv_mae")
        .agg(
            F.count("error").alias("scored_rows"),
            mean_absolute_error("error").alias("mae"),
            F.avg("error").alias("bias"),
            F.expr("100 * avg(double(error BETWEEN q_low AND q_high)) AS coverage_pct"),
        )
        .withColumn("needs_retraining", F.col("mae") > threshold * F.col("cv_mae"))
    )


def _collect_scoring_rows(series: DataFrame, model_metadata: DataFrame) -> DataFrame:
    """Collect ``[target, *features]`` for each bar to score into a ``rows`` array per symbol.

    Rolling statistics are computed only over those bars and their warm-up period.
    """
    with_cutoff = series.join(
        model_metadata.select("symbol", "trained_through"), "symbol"
    )
    warm_up_end_date = F.lead("date", WARM_UP_BARS).over(date_ordered_window())
    recent_bars = (
        filter_eligible_series(with_cutoff, WARM_UP_BARS + 2)
        .withColumn("_too_early", warm_up_end_date < F.col("trained_through"))
        .filter("_too_early IS NOT TRUE")
    )
    scoring_df = with_model_inputs(recent_bars).filter(
        f"date >= trained_through AND bar_number > {WARM_UP_BARS} AND target IS NOT NULL"
    )
    return scoring_df.groupBy("symbol").agg(
        F.collect_list(F.array("target", *INPUTS)).alias("rows")
    )
