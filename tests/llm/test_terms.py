"""Tests for tokenization and term hashing. All texts, including invalid UTF-8, are synthetic."""

import sys
from collections import Counter
from itertools import batched, chain

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm.terms import TermSplitter, terms
from tests.llm.corpus import documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "b",
    "",
    "İstanbul ΟΔΟΣ—ǅ",
    "x_y\0z\xa0é",
    "é½ 😀😀",
    "?!",
    "a a,A",
]


@pytest.fixture(scope="module")
def splitter(spark):
    return TermSplitter(spark)


def with_hashes(docs_df):
    hashes = F.transform(terms(F.col("text")), lambda term: F.xxhash64(term))
    return docs_df.withColumns({"hashes": hashes, "text": F.lower("text")})


def test_tokenization_and_hashing_match_spark_for_all_code_points(spark, splitter):
    all_chars = map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *map("".join, batched(all_chars, 5000))]
    ).select("text")
    invalid_utf8_df = spark.sql("SELECT cast(x'61ff62c320e282' AS string)")
    expected = with_hashes(docs_df.unionAll(invalid_utf8_df)).toArrow()
    texts = expected["text"].combine_chunks()
    for row_slice in (slice(None), slice(3, 8), slice(0, 2), slice(0, 0)):
        for arrow_type in (pa.string(), pa.large_string()):
            actual = splitter.hashes(texts.cast(arrow_type)[row_slice])
            assert actual.to_pylist() == expected["hashes"][row_slice].to_pylist()


def test_each_distinct_word_is_hashed_once_per_batch(splitter, monkeypatch):
    hashed_words = []
    patch_target = "quotemill.llm.terms.xxh64_intdigest"
    monkeypatch.setattr(
        patch_target, lambda word, _: hashed_words.append(word) or len(hashed_words)
    )
    assert splitter.hashes(pa.array(["ka vo, ka", "vo—ka."])).to_pylist() == [
        [1, 2, 1],
        [2, 1],
    ]
    assert hashed_words == [b"ka", b"vo"]


def test_totals_count_each_document_once_per_term(spark, splitter):
    docs_df = with_hashes(
        documents(
            spark, [*EDGE_CASE_TEXTS, *(generate_text(seed, 60) for seed in range(20))]
        )
    )
    doc_freqs, id_sums = Counter(), Counter()
    for row in docs_df.collect():
        doc_freqs.update(set(row.hashes))
        id_sums.update(dict.fromkeys(row.hashes, row.doc_id))
    totals = splitter.totals(docs_df, having=F.lit(1), ids=F.col("doc_id")).collect()
    assert sorted(map(tuple, totals)) == sorted(
        (term, doc_freqs[term], id_sums[term]) for term in doc_freqs
    )
