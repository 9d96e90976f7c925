"""Queries for feature engineering, baselines, model training and forecasting."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.forecasting import baselines, drift, features, paths, shared, training
from quotemill.forecasting.candidates import (
    DEFAULT_CANDIDATES,
    STOCHASTIC_BOOSTING,
    Candidate,
    ElasticNet,
    GradientBoosting,
    RandomForest,
)
from quotemill.forecasting.features import ValidationConfig
from quotemill.operators import sessions
from quotemill.operators.checks import MAX_ERROR_EXAMPLES
from quotemill.operators.selection import Symbols
from quotemill.plans import forecasting
from quotemill.plans.forecasting import ForecastSettings
from quotemill.queries.snapshot import load, create_run, create_seeded_warehouse
from quotemill.sources import catalog
from quotemill.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)


def forecast_next_30_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and refit a model per symbol, then forecast 30 sessions with an 80% interval."""
    warehouse = create_seeded_warehouse(spark, data_dir, catalog.DAILY_BARS)
    holidays = load(spark, data_dir, "holidays")
    forecasts = forecasting.forecast(
        warehouse, create_run(spark), holidays, source=catalog.DAILY_BARS
    )
    return forecasts.drop("overflows")


def forecast_from_stored_models(
    spark: SparkSession, data_dir: str, symbols: Symbols = None
) -> DataFrame:
    """Forecast 30 sessions from the latest bars using each symbol's stored model and interval."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, catalog.DAILY_BARS, catalog.STORED_MODELS
    )
    holidays = load(spark, data_dir, "holidays")
    settings = ForecastSettings(retrain=False)
    forecasts = forecasting.forecast(
        warehouse,
        create_run(spark),
        holidays,
        symbols,
        settings,
        source=catalog.DAILY_BARS,
    )
    return forecasts.filter("NOT overflows").drop("overflows")


def check_model_drift(
    spark: SparkSession, data_dir: str, limit: float = drift.DRIFT_THRESHOLD
) -> DataFrame:
    """Evaluate each stored model on post-training bars and flag those that need retraining."""
    return drift.detect_model_drift(
        load(spark, data_dir, "stored_models"),
        load(spark, data_dir, "daily_bars"),
        limit,
    )


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-close target and the 19 model features for each bar."""
    return features.build_model_features(load(spark, data_dir, "daily_bars"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows for each eligible symbol, labelled with their validation fold."""
    return features.build_training_matrix(_load_training_rows(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the five expanding-window folds for each eligible symbol."""
    return features.compute_fold_bounds(_load_training_rows(spark, data_dir))


def future_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 30 trading sessions after each symbol's last bar."""
    return sessions.future_sessions(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "holidays")
    )


def extend_series_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each symbol's historical and forecast bars into a single series."""
    return paths.extend_series(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "forecast_batch")
    )


def baseline_cv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validation errors for the three baselines that trained models must beat."""
    scores = baselines.evaluate_baselines(_load_training_rows(spark, data_dir))
    return scores.select(
        "symbol", "model_name", "validation_rows", "cv_mae", "rmse", "mape_pct"
    )


def baseline_residual_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best baseline and the 80% interval of its residuals."""
    best_baselines = baselines.evaluate_baselines(
        _load_training_rows(spark, data_dir)
    ).filter("selected")
    return best_baselines.selectExpr(
        "symbol",
        "model_name AS selected_model",
        "cv_mae",
        "validation_rows AS residual_count",
        "q_low",
        "q_high",
    )


def recursive_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 sessions recursively with a baseline, using its predictions as inputs."""
    return baselines.forecast_with_baseline(
        load(spark, data_dir, "daily_bars"), load(spark, data_dir, "holidays")
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline from every historical month end and return its error by horizon."""
    return baselines.walk_forward_backtest(load(spark, data_dir, "daily_bars"))


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net for each eligible symbol and return its coefficients."""
    models = training.fit_models(_load_training_rows(spark, data_dir), ElasticNet())
    return models.select(
        "symbol", "train_rows", "intercept", "coefficients", "train_mae"
    )


def fit_random_forest(
    spark: SparkSession, data_dir: str, model: RandomForest = RandomForest()
) -> DataFrame:
    """Predict each symbol's last fold with a random forest trained on its earlier bars."""
    return training.predict_last_fold(_load_training_rows(spark, data_dir), model)


def fit_gradient_boosting(
    spark: SparkSession, data_dir: str, model: GradientBoosting = GradientBoosting()
) -> DataFrame:
    """Predict each symbol's last fold with gradient-boosted trees trained on its earlier bars."""
    return training.predict_last_fold(_load_training_rows(spark, data_dir), model)


def fit_stochastic_boosting(
    spark: SparkSession, data_dir: str, model: GradientBoosting = STOCHASTIC_BOOSTING
) -> DataFrame:
    """Like ``fit_gradient_boosting``, with more and deeper trees and row/feature subsampling."""
    return training.predict_last_fold(_load_training_rows(spark, data_dir), model)


def cross_validate_models(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[Candidate] = DEFAULT_CANDIDATES,
    validation: ValidationConfig = ValidationConfig(),
) -> DataFrame:
    """Return out-of-fold predictions and residuals for each candidate and eligible symbol."""
    training_rows = features.build_training_rows(
        load(spark, data_dir, "daily_bars"), validation
    )
    return training.cross_validate(training_rows, candidates, validation).drop(
        "train_rows"
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the candidates per symbol, refit and store the best model, and return the scores."""
    bars = load(spark, data_dir, "daily_bars")
    return forecasting.train_models(
        create_seeded_warehouse(spark, data_dir), bars, create_run(spark)
    )


def fit_shared_model(
    spark: SparkSession, data_dir: str, cut: date = date(2025, 10, 1)
) -> DataFrame:
    """Train one model on all symbols before ``cut`` and predict next closes from that date on."""
    return shared.predict_with_shared_model(load(spark, data_dir, "daily_bars"), cut)


def backtest_learned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's forecast with the actuals for each symbol's last 30 bars."""
    steps = checkpoint_dataframe(paths.backtest(load(spark, data_dir, "daily_bars")))
    overflowed_symbols = steps.filter("overflowed").select("symbol").distinct()
    if examples := [
        symbol for (symbol,) in overflowed_symbols.take(MAX_ERROR_EXAMPLES)
    ]:
        log.warning(
            "%d paths overflow and stop moving, such as %s",
            overflowed_symbols.count(),
            examples,
        )
    return steps.drop("overflowed")


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_training_rows(load(spark, data_dir, "daily_bars"))
