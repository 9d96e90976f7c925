"""Builders for small test tables. All symbols and prices are synthetic."""

import itertools
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotemill import schemas
from quotemill.runs import Run

FIRST_DAY = date(2023, 1, 2)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


RUN = Run("tonight", parse_utc("2024-03-01 23:00"))
NEXT_RUN = Run("tomorrow", parse_utc("2024-03-02 23:00"))


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from the rows using the given schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the ``order_by`` columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[column] for row in collect_records(df, *(order_by or [column]))]


def iter_weekdays(first: date = FIRST_DAY) -> Iterator[date]:
    """Yield every weekday (Monday to Friday) on or after ``first``."""
    days = (first + timedelta(offset) for offset in itertools.count())
    return (day for day in days if day.weekday() < 5)


def raw_row(**overrides) -> dict:
    """Build a valid daily raw log row, applying any column overrides."""
    row = {
        "source_symbol": "AAA",
        "source_interval": "1d",
        "date": parse_utc("2024-01-02"),
        "open": 10.0,
        "high": 12.0,
        "low": 9.0,
        "close": 11.0,
        "adj_close": 11.0,
        "volume": 100,
        "source_system": "feed",
        "ingestion_run_id": "run-1",
        "ingestion_ts": parse_utc("2024-01-03 01:00"),
    } | overrides
    return {"ingestion_date": row["ingestion_ts"] and row["ingestion_ts"].date()} | row


def make_raw_log_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a raw log DataFrame from the given rows."""
    return make_df(spark, schemas.RAW_LOG, rows)


def source_row(day: date | str, symbol: str | None = "AAA", **overrides) -> dict:
    """Build a valid daily price source row, applying any column overrides."""
    return raw_row(symbol=symbol, date=parse_utc(str(day))) | overrides


def bar_rows(
    closes: Iterable[float], symbol: str = "AAA", first: date = FIRST_DAY
) -> list[dict]:
    """Build clean bars on consecutive weekdays, with every price column set to the close."""
    return [
        {"symbol": symbol, "date": day, "volume": 1000}
        | dict.fromkeys(schemas.PRICE_COLUMNS, close)
        for day, close in zip(iter_weekdays(first), map(float, closes))
    ]


def make_bars_df(spark: SparkSession, *series: Sequence[dict]) -> DataFrame:
    """Build a daily bars DataFrame by concatenating the given lists of bars."""
    return make_df(spark, schemas.DAILY_BARS, itertools.chain(*series))


def holidays(spark: SparkSession, *days: date) -> DataFrame:
    """Build a holidays DataFrame from the given dates."""
    return make_df(spark, schemas.HOLIDAYS, ({"date": day} for day in days))


def random_walk(length: int, seed: int, start: float = 100.0) -> np.ndarray:
    """Generate closing prices as a geometric random walk with about 1.5% daily volatility."""
    return (
        start * np.random.default_rng(seed).lognormal(0, 0.015, length).cumprod()
    ).round(2)


def forecast_rows(
    symbol: str = "AAA", steps: int = 30, first: date = FIRST_DAY
) -> list[dict]:
    """Build a valid, rising forecast on consecutive weekdays."""
    return [
        {
            "symbol": symbol,
            "forecast_date": day,
            "horizon_day": step,
            "pred_close": 100.0 + step,
            "pred_low_80": 95.0 + step,
            "pred_high_80": 105.0 + step,
            "model_name": "elastic_net",
            "cv_mae": 1.5,
            "run_id": "model-run",
        }
        for step, day in zip(range(1, steps + 1), iter_weekdays(first))
    ]


def metrics_row(symbol: str = "AAA") -> dict:
    """Build the model metrics row that matches ``forecast_rows``."""
    return {
        "symbol": symbol,
        "selected_model": "elastic_net",
        "best_cv_mae": 1.5,
        "train_rows": 250,
        "run_id": "model-run",
    }


def model_row(
    symbol: str = "AAA", weights: dict[int, float] | None = None, **overrides
) -> dict:
    """Build a stored model row from ``weights``, keyed by feature index, and column overrides."""
    return {
        "symbol": symbol,
        "model_name": "elastic_net" if weights else "random_forest",
        "trained_through": date(2025, 10, 1),
        "train_rows": 250,
        "cv_mae": 1.5,
        "q_low": -1.0,
        "q_high": 2.0,
        "intercept": 0.0,
        "coefficients": (
            [weights.get(feature_index, 0.0) for feature_index in range(19)]
            if weights
            else []
        ),
        "tree_weight": 1.0,
        "trees": [],
        "run_id": "model-run",
    } | overrides
