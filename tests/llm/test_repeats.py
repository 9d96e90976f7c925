"""Tests that heavily duplicated rows are distributed across tasks without causing skew."""

from pyspark.sql import functions as F

from quotemill.llm import mixing
from quotemill.llm.packing import pack_pieces
from quotemill.llm.repeats import COPIES_PER_CHUNK, number_duplicate_rows
from tests.llm.corpus import table


def test_duplicate_rows_are_numbered_consecutively_without_skew(spark):
    counts = {
        "a": 1,
        None: 3,
        "b": COPIES_PER_CHUNK,
        "c": COPIES_PER_CHUNK + 1,
        "hot": 400_000,
    }
    counts_df = table(spark, "first string, times int", counts.items())
    numbered_df = number_duplicate_rows(
        counts_df.selectExpr("explode(array_repeat(first, times)) AS first")
    )
    copy_stats = F.array(
        F.count("*"), F.count_distinct("copy"), F.min("copy"), F.max("copy")
    )
    actual = dict(numbered_df.groupBy("first").agg(copy_stats).collect())
    assert actual == {
        key: [count, count, 0, count - 1] for key, count in counts.items()
    }
    partition_sizes = dict(
        numbered_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(partition_sizes.values()) < counts["hot"] / 2


def test_mixing_bounds_bucket_size_for_duplicate_rows(spark, monkeypatch):
    original_line_up = mixing._line_up

    def line_up_with_size_check(bucket):
        if len(bucket) > 1000:
            raise ValueError(f"One task got {len(bucket)} rows")
        return original_line_up(bucket)

    monkeypatch.setattr(mixing, "_line_up", line_up_with_size_check)
    docs_df = spark.range(30_000).selectExpr(
        "7L AS doc_id", "10L AS size", "array('web') AS sources"
    )
    mix = mixing.mix_sources(docs_df, {"web": 1}, share=0.4)
    assert dict(mix.documents.groupBy("copies").count().collect()) == {
        0: 18_000,
        1: 12_000,
    }


def test_packing_assigns_every_duplicate_piece_to_a_sequence(spark):
    pieces_df = spark.range(30_000).selectExpr(
        "7L AS doc_id", "0 AS piece", "16L AS length"
    )
    packed_df = pack_pieces(pieces_df, 64, shard_pieces=5000)
    totals_df = packed_df.selectExpr(
        "count(*)", "count(DISTINCT copy)", "count(DISTINCT sequence_id)"
    )
    num_rows, num_copies, num_sequences = totals_df.first()
    assert num_rows == num_copies == 30_000 and 7500 <= num_sequences < 7500 + 6
