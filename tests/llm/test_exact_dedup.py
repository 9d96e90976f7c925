import pytest
from pyspark.sql import functions as F

from quotemill.llm import exact_dedup
from quotemill.session import default_settings
from tests.llm.corpus import documents, generate_text
from tests.support.builders import collect_column


def test_chunks_reconstruct_text_and_respect_size_limits(spark):
    texts = [
        generate_text(1, 9000),
        "é" * 20_000,
        "漢字かな交じり文" * 3000,
        "a",
        "a" * 8192,
        "a" * 8193,
    ]
    chunks_col = exact_dedup.split_content_defined_chunks(F.col("text"))
    chunked_df = documents(spark, texts).withColumn("chunks", chunks_col)
    for text, chunks in zip(texts, collect_column(chunked_df, "chunks", "doc_id")):
        assert "".join(chunks).encode("latin-1").decode() == text
        assert max(map(len, chunks)) <= exact_dedup.MAX_CHUNK_BYTES
        assert all(len(chunk) >= exact_dedup.MIN_CHUNK_BYTES for chunk in chunks[:-1])


def test_insertion_changes_only_nearby_chunk_digests(spark):
    docs_df = documents(
        spark, [generate_text(1, 20_000), "Preface " + generate_text(1, 20_000)]
    )
    manifests = collect_column(
        exact_dedup.build_chunk_manifests(docs_df), "recipe", "doc_id"
    )
    original, edited = (
        {entry["digest"] for entry in manifest} for manifest in manifests
    )
    assert len(original) > 50 and 1 <= len(edited - original) <= 3


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_hash_collisions_do_not_merge_distinct_texts(spark, broadcast_bytes):
    first = generate_text(1, 2000)
    second = generate_text(2, 2000)
    texts = [
        first + second,
        second + first,
        first + second + "!",
        f"{first} {second}",
        "a",
        "b",
    ]
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        groups_df = exact_dedup.find_exact_duplicates(
            documents(spark, texts), digest=lambda chunk: F.length(chunk) % 2
        )
        assert collect_column(groups_df, "keep_id", "doc_id") == [3, 1, 2, 3, 4, 5]


def test_supports_custom_normalization(spark):
    groups_df = exact_dedup.find_exact_duplicates(
        documents(spark, ["A b", "a B", "ab"]), normalize=F.lower
    )
    assert collect_column(groups_df, "kept", "doc_id") == [True, False, True]
