import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.errors import QuotemillError
from quotemill.llm import queries
from quotemill.llm.flow import allocate_capped_targets, min_cost_flow
from quotemill.llm.mixing import mix_sources
from tests.llm.corpus import read_table, table
from tests.support.builders import collect_column, collect_records

SIZED_DOCS_SCHEMA = "doc_id long, size long, sources array<string>"


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Allocate the total by weight, capping each source at 3x its size and redistributing the excess."""
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        rate = remaining / sum(weights[source] for source in sizes.keys() - capped)
        over_cap = {
            source for source in sizes if rate * weights[source] > 3 * sizes[source]
        }
        if over_cap == capped:
            return {
                source: min(rate * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped = over_cap


def test_sampled_size_per_source_is_close_to_target(spark, corpus_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table(corpus_dir, "documents")}
    mix_rows = queries.source_mix(spark, corpus_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert sorted(row.doc_id for row in mix_rows) == sorted(docs_by_id)
    for row in mix_rows:
        assert row.size == len((docs_by_id[row.doc_id]["text"] or "").encode().split())
        assert row.taken in [copies * row.size for copies in range(4)]
        sizes[docs_by_id[row.doc_id]["source"]] += row.size
        sampled_sizes[docs_by_id[row.doc_id]["source"]] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_capped_targets(
        sizes, dict(zip(sorted_sources, itertools.cycle([1, 2, 3])))
    )
    for row in mix_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        max_doc_size = max(row.size for row in mix_rows if row.source == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1


def test_overlapping_sources_do_not_repeat_documents_while_unsampled_ones_remain(spark):
    memberships = [
        ["web"],
        ["web", "books"],
        ["books", "web", "web"],
        ["web"],
        [],
        None,
    ]
    docs_df = table(
        spark,
        SIZED_DOCS_SCHEMA,
        [(i, 10 + i % 7, memberships[i % 6]) for i in range(6000)],
    )
    mix = mix_sources(docs_df, {"web": 3, "books": 2}, share=0.6)
    rows = collect_records(mix.documents, "doc_id")
    credited_sizes = Counter()
    for row in rows:
        assert row["copies"] <= 1 and set(row["credited"]) <= set(row["sources"])
        credited_sizes.update(dict.fromkeys(row["credited"], row["size"]))
    for source in mix.sources.collect():
        assert source.routed == round(source.target)
        assert abs(credited_sizes[source.source] - source.target) <= 20

    def get_copy_counts(df, seed):
        rerun = mix_sources(df, {"web": 3, "books": 2}, share=0.6, seed=seed)
        return collect_column(rerun.documents, "copies", "doc_id")

    assert (
        get_copy_counts(docs_df.repartition(5), 42)
        == [row["copies"] for row in rows]
        != get_copy_counts(docs_df, 7)
    )


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    docs_df = table(spark, SIZED_DOCS_SCHEMA, [(i, 1, [str(i)]) for i in range(4)])
    with pytest.raises(QuotemillError, match="more than 3 patterns"):
        mix_sources(docs_df, {}, max_patterns=3)


def test_excess_over_cap_is_redistributed():
    caps = {"a": 10, "b": 35, "c": 900, "d": 900}
    weights = {"a": 2, "b": 1, "c": 1}
    assert allocate_capped_targets(caps, weights, 100) == {
        "a": 10,
        "b": 35,
        "c": 55,
        "d": 0,
    }


@settings(deadline=None, max_examples=60)
@given(st.tuples(*[st.integers(0, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_max_flow_matches_brute_force(supply, demand):
    sizes = dict(zip([("a", "b"), ("b", "c"), ("a",), ("a", "c")], supply))
    quotas = dict(zip("abc", demand))

    def compute_objective(arcs) -> tuple | None:
        loads = {
            p: sum(words for (pattern, _), words in arcs if pattern == p) for p in sizes
        }
        if all(loads[pattern] <= 3 * size for pattern, size in sizes.items()):
            cost = sum(
                (1 + word // sizes[p]) ** 2 for p in sizes for word in range(loads[p])
            )
            return sum(loads.values()), -cost

    def enumerate_allocations(source):
        arcs = [(pattern, source) for pattern in sizes if source in pattern]
        allocations = itertools.product(range(quotas[source] + 1), repeat=len(arcs))
        return [
            list(zip(arcs, amounts))
            for amounts in allocations
            if sum(amounts) <= quotas[source]
        ]

    objectives = (
        compute_objective(a + b + c)
        for a, b, c in itertools.product(*map(enumerate_allocations, quotas))
    )
    flow = min_cost_flow(sizes, quotas, max_repeats=3)
    arc_flows = [
        ((p, source), words) for p in flow for source, words in flow[p].items()
    ]
    assert all(
        words >= 0 and source in pattern for (pattern, source), words in arc_flows
    )
    assert all(
        sum(flow[p][source] for p in flow) <= quotas[source] for source in quotas
    )
    assert compute_objective(arc_flows) == max(filter(None, objectives))
