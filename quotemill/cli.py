"""Command-line interface: ``python -m quotemill <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.errors import QuotemillError
from quotemill.forecasting.candidates import DEFAULT_CANDIDATES, STOCHASTIC_BOOSTING
from quotemill.plans import maintenance
from quotemill.plans.forecasting import ForecastSettings
from quotemill.plans.nightly import STAGES, NightlyJob
from quotemill.queries import (
    analytics,
    cleaning,
    forecasting,
    ingestion,
    nightly,
    quality,
    serving,
    streams,
)
from quotemill.runs import Run
from quotemill.session import build_session
from quotemill.sources import feeds, landing, price_files
from quotemill.sources.warehouse import Namespaces, Warehouse
from quotemill.streaming import clean_bars, raw_log
from quotemill.streaming.runner import StreamRunner

log = logging.getLogger(__name__)

CANDIDATES = {
    candidate.name: candidate
    for candidate in (*DEFAULT_CANDIDATES, STOCHASTIC_BOOSTING)
}
# Streaming job name -> (job, Parquet input schema). The schema is None for raw text downloads.
STREAMS = {
    "landed-files": (raw_log.ingest_landed_lines, None),
    "clean-bars": (raw_log.upsert_clean_bars, schemas.RAW_BARS),
    "distinct-readings": (raw_log.append_distinct_readings, schemas.RAW_BARS),
    "quality-counts": (raw_log.count_quality_issues, schemas.RAW_BARS),
    "monthly-bars": (raw_log.upsert_monthly_bars, schemas.RAW_BARS),
    "latest-indicators": (clean_bars.upsert_latest_indicators, schemas.DAILY_BARS),
    "price-alerts": (clean_bars.upsert_price_alerts, schemas.DAILY_BARS),
    "forecast-scores": (clean_bars.upsert_forecast_scores, schemas.DAILY_BARS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return 0
    try:
        options.execute(spark or build_session(options.master), options)
    except (QuotemillError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        ingestion,
        cleaning,
        analytics,
        forecasting,
        serving,
        quality,
        nightly,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    run = Run.start(spark, options.run_id, options.clock)
    log.info(
        "To resume this run, pass --run-id %s --clock %s",
        run.run_id,
        run.clock.isoformat(),
    )
    source = holidays = None
    if options.source:
        source = price_files.read_bars(spark, options.source, options.source_format)
    if options.holidays:
        holidays = spark.read.schema(schemas.HOLIDAYS).parquet(options.holidays)
    settings = ForecastSettings(
        horizon=options.horizon,
        flat_threshold=options.flat_threshold,
        candidates=[CANDIDATES[name] for name in options.candidates],
        retrain=not options.stored_models,
    )
    NightlyJob(
        _create_warehouse(spark, options),
        run,
        source,
        holidays,
        symbols=options.symbols,
        interval=options.interval,
        ingested_since=options.ingested_since,
        settings=settings,
        enforce_quality=options.enforce,
    ).execute(options.stages)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job, schema = STREAMS[options.job]
    warehouse = _create_warehouse(spark, options)
    runner = StreamRunner(options.checkpoint, options.every)
    if schema is None:
        lines = landing.stream_lines(spark, options.folder, options.files_per_batch)
        with landing.small_file_settings(spark):
            job(warehouse, lines, runner).awaitTermination()
    else:
        stream_df = feeds.read_parquet_stream(
            spark, options.folder, schema, options.files_per_batch
        )
        job(warehouse, stream_df, runner).awaitTermination()


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    maintenance.maintain(
        _create_warehouse(spark, options), options.file_megabytes * 1024**2
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    names = (
        getattr(options, f"{layer.name}_namespace") for layer in fields(Namespaces)
    )
    return Warehouse(spark, options.warehouse, Namespaces(*names))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quotemill", description="Price-bar jobs on Apache Spark."
    )
    parser.add_argument("--master", help="where to run, unless spark-submit says so")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_warehouse_command(
        name: str, handler: Callable, description: str
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(execute=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        for layer in fields(Namespaces):
            subparser.add_argument(f"--{layer.name}-namespace", default=layer.default)
        return subparser.add_argument

    defaults = ForecastSettings()
    add_arg = add_warehouse_command(
        "nightly", _run_stages, "run the stages from source to quality report"
    )
    add_arg("--stages", nargs="+", choices=STAGES, default=STAGES)
    add_arg("--source", help="the price files to ingest")
    add_arg("--source-format", choices=price_files.FILE_FORMATS, default="parquet")
    add_arg(
        "--holidays",
        help="Parquet files with the exchange's holidays in the column 'date'",
    )
    add_arg("--symbols", nargs="+", help="default: all")
    add_arg("--interval", help="ingest only bars of this interval, such as 1d")
    add_arg(
        "--ingested-since",
        type=date.fromisoformat,
        help="clean and refresh from this day on",
    )
    add_arg("--run-id")
    add_arg("--clock", type=datetime.fromisoformat, help="the run's time; default: now")
    add_arg(
        "--horizon", type=int, default=defaults.horizon, help="sessions to forecast"
    )
    add_arg("--flat-threshold", type=float, default=defaults.flat_threshold)
    default_names = [candidate.name for candidate in defaults.candidates]
    add_arg("--candidates", nargs="+", choices=CANDIDATES, default=default_names)
    add_arg(
        "--stored-models", action="store_true", help="forecast without training again"
    )
    add_arg(
        "--enforce",
        action="store_true",
        help="fail if the quality report has a failure",
    )

    add_arg = add_warehouse_command(
        "stream", _stream, "run a streaming job on the files that reach a folder"
    )
    add_arg("job", choices=STREAMS)
    add_arg("--folder", required=True, help="the folder to watch")
    add_arg("--checkpoint", required=True, help="where the stream keeps its progress")
    add_arg(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    add_arg("--files-per-batch", type=int, default=100_000)

    add_arg = add_warehouse_command(
        "maintain", _maintain, "compact the partitions that have many files"
    )
    add_arg(
        "--file-megabytes", type=int, default=maintenance.TARGET_FILE_BYTES // 1024**2
    )

    subparsers.add_parser("list", help="list the queries")
    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of Parquet tables"
    )
    query_parser.set_defaults(execute=_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="the folder with the <table>.parquet files"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: print some rows"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    return parser
