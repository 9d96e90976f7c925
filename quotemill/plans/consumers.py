"""Predefined warehouse queries for dashboards and analysts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators.selection import (
    Symbols,
    get_top_n_per_group,
    desc_nulls_last,
    get_top_n,
    filter_symbols,
)
from quotemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from quotemill.sources import catalog
from quotemill.sources.warehouse import Warehouse

_LAST_TIE_BREAKERS = (*BAR_VALUE_COLUMNS, "source_system", "ingestion_date")


def get_latest_forecasts(warehouse: Warehouse, symbols: Symbols = None) -> DataFrame:
    """Return each symbol's next-day forecast from the consumer-facing view."""
    table = warehouse.table(catalog.FORECAST_LATEST)
    view_name = f"{table.namespace}.{catalog.LATEST_VIEW}"
    # Reading the table also refreshes the view if another session has published a newer version.
    columns = table.read().drop("run_id").columns
    if not warehouse.spark.catalog.tableExists(view_name):
        table.expose_view(catalog.LATEST_VIEW)
    return filter_symbols(warehouse.spark.table(view_name), symbols).select(*columns)


def forecast_history(warehouse: Warehouse, symbols: Symbols = None) -> DataFrame:
    """Return all published forecasts, ordered by forecast date."""
    history = filter_symbols(warehouse.read(catalog.FORECAST_HISTORY), symbols)
    return history.drop("run_id").orderBy("forecast_date", "symbol", "horizon_day")


def get_earliest_forecasts(
    warehouse: Warehouse, symbols: Symbols = None, count: int = 30
) -> DataFrame:
    """Return the published forecasts with the earliest forecast dates, avoiding a full sort."""
    return forecast_history(warehouse, symbols).limit(count)


def get_forecast_metrics(warehouse: Warehouse, symbols: Symbols = None) -> DataFrame:
    """Return each symbol's currently served model and its validation error."""
    metrics = filter_symbols(warehouse.read(catalog.SERVING_METRICS), symbols)
    return metrics.drop("run_id", "loaded_ts")


def get_forecast_paths(
    warehouse: Warehouse, symbols: Symbols = None, steps: int = 30
) -> DataFrame:
    """Return the first ``steps`` rows of each symbol's current forecast, with interval bounds."""
    batch = filter_symbols(warehouse.read(catalog.FORECAST_BATCH), symbols).selectExpr(
        "symbol",
        "horizon_day",
        "forecast_date",
        "pred_close AS predicted_close",
        "pred_low_80 AS confidence_lower",
        "pred_high_80 AS confidence_upper",
    )
    first_steps = get_top_n_per_group(batch, ["symbol"], ["horizon_day"], steps)
    return first_steps.orderBy("symbol", "forecast_date", "horizon_day")


def get_prices_in_range(
    warehouse: Warehouse, start_date: date, end_date: date, symbols: Symbols = None
) -> DataFrame:
    """Return close, volume and adjusted close for an inclusive range, sorted by symbol and date."""
    bars = warehouse.table(catalog.DAILY_BARS).read_between(
        *map(catalog.month_of, (start_date, end_date))
    )
    bars_in_range = filter_symbols(bars, symbols).filter(
        F.col("date").between(start_date, end_date)
    )
    return bars_in_range.select(*BAR_KEY, "close", "volume", "adj_close").orderBy(
        *BAR_KEY
    )


def get_recent_raw_bars(
    warehouse: Warehouse,
    ingested_since: date,
    count: int = 100,
    symbols: Symbols = None,
) -> DataFrame:
    """Return each symbol's latest raw bars among those ingested on or after ``ingested_since``."""
    raw_bars = filter_symbols(_read_raw_bars(warehouse), symbols, "source_symbol")
    recent_bars = raw_bars.filter(
        F.isnotnull("source_symbol") & (F.col("ingestion_date") >= ingested_since)
    )
    sort_cols = (
        "date",
        "ingestion_ts",
        "ingestion_run_id",
        "source_interval",
        *_LAST_TIE_BREAKERS,
    )
    return get_top_n_per_group(
        recent_bars, ["source_symbol"], desc_nulls_last(sort_cols), count
    )


def get_last_ingested_rows(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the most recently ingested raw rows across all symbols."""
    sort_cols = (
        "ingestion_ts",
        "date",
        "source_symbol",
        "source_interval",
        "ingestion_run_id",
    )
    return get_top_n(
        _read_raw_bars(warehouse), (*sort_cols, *_LAST_TIE_BREAKERS), count
    )


def get_latest_clean_bars(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the latest clean bars by date across all symbols."""
    return get_top_n(warehouse.read(catalog.DAILY_BARS), ("date", "symbol"), count)


def get_latest_indicators(
    warehouse: Warehouse, count: int = 20, symbols: Symbols = None
) -> DataFrame:
    """Return the latest stored indicator rows, ordered by date descending, then symbol."""
    indicators = filter_symbols(warehouse.read(catalog.DAILY_INDICATORS), symbols)
    return indicators.orderBy(F.desc("date"), "symbol").limit(count)


def get_latest_quality_reports(warehouse: Warehouse, count: int = 20) -> DataFrame:
    """Return the latest quality report rows, ordered by report time descending, then symbol."""
    reports = warehouse.read(catalog.QUALITY_REPORT)
    return reports.orderBy(F.desc("report_ts"), "symbol", "run_id").limit(count)


def serving_status(warehouse: Warehouse, symbols: Symbols = None) -> DataFrame:
    """Return the status of each symbol's last completed publish."""
    return filter_symbols(warehouse.read(catalog.SERVING_STATUS), symbols)


def _read_raw_bars(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(catalog.RAW_BARS).select(*schemas.RAW_BARS.names)
