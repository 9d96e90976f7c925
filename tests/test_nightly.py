from dataclasses import replace

import pytest

from quotemill import cli, schemas
from quotemill.sources import catalog
from quotemill.sources.tables import Table
from tests.support.builders import (
    parse_utc,
    make_df,
    holidays,
    source_row,
)


def make_source_df(spark, rows):
    source_rows = (
        bar | {"date": parse_utc(str(bar["date"])), "source_interval": "1d"}
        for bar in rows
    )
    return make_df(
        spark, schemas.SOURCE_BARS, [*source_rows, source_row("2024-01-02", volume=-1)]
    )


def test_cli_ingests_cleans_and_maintains_warehouse(spark, warehouse, tmp_path):
    def run_cli(command, *args):
        namespaces = vars(warehouse.namespaces)
        namespace_args = (
            f"--{layer}-namespace={name}" for layer, name in namespaces.items()
        )
        return cli.main(
            [command, f"--warehouse={warehouse.root}", *namespace_args, *args], spark
        )

    header = "Date,Open,High,Low,Close,Volume"
    (tmp_path / "prices.csv").write_text(f"Symbol,{header}\nAAA,2024-01-02,1,2,1,2,9\n")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1,0,1d,B%2FB.csv").write_text(
        f"{header}\n2024-01-02,1,3,1,3,9\n"
    )

    assert run_cli("nightly", "--stages", "clean") == 1
    stream_args = (f"--folder={tmp_path}/landing", f"--checkpoint={tmp_path}/progress")
    assert run_cli("stream", "landed-files", *stream_args) == 0
    source_args = (f"--source={tmp_path}/prices.csv", "--source-format=csv")
    assert run_cli("nightly", *source_args, "--stages", "ingest", "clean") == 0
    assert run_cli("maintain") == 0
    clean_df = warehouse.read(catalog.DAILY_BARS).select("symbol", "close")
    assert sorted(clean_df.collect()) == [("AAA", 2), ("B/B", 3)]


def test_cli_lists_and_runs_queries(spark, sample_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "validation_counts" in capsys.readouterr().out
    assert cli.main(["query", "validation_counts", "--data", sample_dir], spark) == 0
    assert "rejected_rows" in capsys.readouterr().out
