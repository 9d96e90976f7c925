import pytest

from quotemill.llm.documents import select_documents
from quotemill.session import default_settings
from tests.llm.corpus import table

DOCUMENTS_SCHEMA = "doc_id long, text string, copies string"
DOCUMENT_ROWS = [
    (i, text, "own")
    for i, text in [*enumerate([None, "b", "c", "d", "e", "f"]), (None, "g")]
]
DECISIONS = [(0, 1), (1, 0), (2, 3), (3, None), (5, 0), (5, 1), (9, 2), (None, 1)]
EXPECTED_ROWS = [(0, None, "own"), *[(2, "c", "own")] * 3, (5, "f", "own")]


def taken(spark, rows, **settings) -> tuple[list[tuple], bool]:
    """Return the rows selected by ``DECISIONS`` and whether the plan shuffles the documents."""
    decisions_df = table(spark, "doc_id long, copies int", DECISIONS)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = select_documents(
            table(spark, DOCUMENTS_SCHEMA, rows), decisions_df, **settings
        )
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return (
            sorted(map(tuple, result_df.collect())),
            "Exchange hashpartitioning" in plan,
        )


@pytest.mark.parametrize("max_broadcast_ids, shuffled", [(4, False), (3, True)])
def test_shuffles_documents_only_above_broadcast_limit(
    spark, max_broadcast_ids, shuffled
):
    assert taken(spark, DOCUMENT_ROWS, max_broadcast_ids=max_broadcast_ids) == (
        EXPECTED_ROWS,
        shuffled,
    )


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_deduplicates_ids_keeping_longest_text(spark, max_broadcast_ids):
    rows = [*DOCUMENT_ROWS * 2, (2, "", "other"), (5, None, "other")]
    assert taken(spark, rows, max_broadcast_ids=max_broadcast_ids)[0] == EXPECTED_ROWS
