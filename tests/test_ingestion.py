from datetime import date

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.runs import JOB_RUN_ID_SETTING, Run
from quotemill.session import default_settings
from quotemill.sources import catalog, landing, price_files
from quotemill.sources.tables import Table
from tests.support.builders import parse_utc, make_df, source_row
from tests.support.compare import assert_dataframes_equal


def source(spark, *rows):
    return make_df(spark, schemas.SOURCE_BARS, rows)


def land(warehouse, *files):
    metadata = {
        "symbol": "A/B",
        "source_interval": "1d",
        "landed_ts": parse_utc("2024-01-05 01:00"),
    }
    rows = (
        metadata | {"file_id": file_id, "file_format": file_format, "file_text": text}
        for file_id, (file_format, text) in enumerate(files)
    )
    landing_dir = str(warehouse.root / "landing folder")
    landing.write_landing_files(
        make_df(warehouse.spark, schemas.LANDED_FILES, rows), landing_dir
    )
    return landing_dir


@pytest.mark.parametrize("file_format", price_files.FILE_FORMATS)
def test_price_files_round_trip(spark, tmp_path, file_format):
    expected_row = source_row("2024-01-03", adj_close=None, volume=2**40)
    excluded_rows = (
        source_row("2024-01-02 23:59:59"),
        source_row("2024-01-03", "BBB"),
        source_row("2024-01-03", source_interval="1h"),
    )
    renamed_df = source(spark, expected_row, *excluded_rows).withColumnsRenamed(
        {"adj_close": "Adj Close", "date": "Date", "source_interval": "Interval"}
    )
    path = str(tmp_path / "prices")
    renamed_df.withColumn("Other", F.lit(1)).write.option("header", True).save(
        path, file_format
    )
    result_df = price_files.read_bars(
        spark, path, file_format, ["AAA"], date(2024, 1, 3), "1d"
    )
    assert_dataframes_equal(result_df, source(spark, expected_row))


def test_run_id_precedence_is_explicit_then_job_then_interactive(spark):
    assert Run.start(spark).run_id == "interactive"
    with default_settings(spark, {JOB_RUN_ID_SETTING: "job-7"}):
        assert (Run.start(spark).run_id, Run.start(spark, "mine").run_id) == (
            "job-7",
            "mine",
        )
