"""Check the physical plan properties that let jobs scale to large, skewed data."""

import pytest
from pyspark.sql import functions as F

from quotemill.operators import layout, selection
from quotemill.queries import (
    analytics,
    cleaning,
    forecasting,
    ingestion,
    quality,
    serving,
)
from quotemill.session import default_settings
from tests.support.builders import collect_column


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.macd_lines,
        analytics.relative_strength_index,
        analytics.moving_average_crossovers,
        analytics.query_recent_indicators,
        cleaning.bars_as_of,
        forecasting.training_matrix,
        forecasting.time_series_folds,
        forecasting.baseline_residual_bands,
        forecasting.walk_forward_backtest,
        ingestion.high_water_marks,
        quality.check_layer_coverage,
        quality.check_model_inputs,
        quality.find_interrupted_publishes,
    ],
)
def test_query_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == plan.count("Exchange ") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query",
    [
        forecasting.future_sessions,
        quality.missing_sessions,
        serving.forecast_skill_by_symbol,
    ],
)
def test_calendar_and_as_of_lookups_are_equi_joins(spark, sample_dir, query):
    plan = get_final_plan(query(spark, sample_dir))
    assert not any(
        node in plan for node in ("NestedLoop", "Cartesian", "SinglePartition")
    )


def test_version_history_scans_raw_log_once(spark, sample_dir):
    assert (
        get_final_plan(cleaning.bar_version_history(spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(analytics.query_price_range(spark, sample_dir))
    pushed_filters, read_schema = plan.split("PushedFilters: ")[1].split("ReadSchema: ")
    assert "GreaterThanOrEqual(date,2025-01-01)" in pushed_filters
    assert "open" not in read_schema


def test_balanced_range_partitioning_spreads_duplicate_rows(spark):
    skewed_df = spark.range(48_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    sizes_df = (
        layout.repartition_by_balanced_range(skewed_df, ["key"], 8)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(collect_column(sizes_df, "count")) < 48_000 / 4


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_applies_partial_limit_to_skewed_group(spark, count):
    skewed_df = spark.range(20_000, numPartitions=4).withColumn(
        "group", F.expr("sign(id)")
    )
    top_n_df = selection.get_top_n_per_group(skewed_df, ["group"], ["id"], count)
    assert collect_column(top_n_df, "id") == list(range(count + 1))
    plan = get_final_plan(top_n_df)
    assert "Partial" in plan or "_task" in plan
