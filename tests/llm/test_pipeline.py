from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import queries
from quotemill.sources.scratch import checkpoint_dataframe
from tests.llm.corpus import generate_text, write_corpus_tables
from tests.support.builders import collect_column


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # 20 deliberately low-quality texts, then clean texts, an exact duplicate (after whitespace
    # normalization) and a near-duplicate at Hamming distance 2.
    texts = [f"{seed} ### " * 200 for seed in range(20)]
    texts += [generate_text(seed, 50 * seed) for seed in range(20, 120)]
    texts += [texts[50].replace("\n", "\n\n"), texts[119] + " Kavo."]
    tables = {
        "documents": [(i, text, "abc"[i % 3]) for i, text in enumerate(texts)],
        "labels": [(i, int(i >= 20), 0) for i in range(5, 100)],
    }
    input_dir = write_corpus_tables(tmp_path, tables)
    outputs = [queries.load(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_dataframe(stage(spark, outputs[-1], input_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    clean_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        collect_column(output, "doc_id") for output in outputs[1:-1]
    )
    assert clean_ids == list(range(20, 122))
    assert (
        set(clean_ids) - set(exact_dedup_ids),
        set(exact_dedup_ids) - set(near_dedup_ids),
    ) == ({50}, {121})
    words_per_source = Counter()
    for doc_id in mixed_ids:
        words_per_source["abc"[doc_id % 3]] += len(texts[doc_id].split())
    words_per_weight = sum(len(texts[doc_id].split()) for doc_id in near_dedup_ids) / 6
    assert set(mixed_ids) < set(near_dedup_ids)
    assert [
        words_per_source[source] / words_per_weight for source in "abc"
    ] == pytest.approx([1, 2, 3], rel=0.02)
    assert collect_column(outputs[-1].filter("piece = 0"), "doc_id") == mixed_ids


@pytest.mark.parametrize(
    "corpus", ["awkward_corpus", "repeated_corpus", "empty_corpus"]
)
def test_pipeline_handles_edge_case_corpora(spark, request, corpus):
    pieces = corpus_pipeline.run(spark, request.getfixturevalue(corpus)).collect()
    assert bool(pieces) == (corpus != "empty_corpus")
    assert all(piece.doc_id is not None and piece.copy < 3 for piece in pieces)
