"""Mix possibly overlapping sources to target weights while minimising document repetition.

Documents are aggregated by source membership pattern, a min-cost flow determines how many words
each pattern supplies to each source, and whole documents are then sampled in a seeded order.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quotemill.errors import QuotemillError
from quotemill.llm.flow import (
    MembershipPattern,
    Source,
    allocate_capped_targets,
    min_cost_flow,
)
from quotemill.llm.repeats import number_duplicate_rows
from quotemill.sources.scratch import checkpoint_dataframe

MIN_BUCKET_DOCUMENTS = 256
SOURCES_SCHEMA = "source string, source_size long, target double, routed long"
SEGMENT_TYPE = "struct<source string, start long, end long>"
PLANS_SCHEMA = f"pattern string, tape long, buckets long, shares array<{SEGMENT_TYPE}>"

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixResult:
    """The per-document selection and per-source totals of a mix.

    ``documents`` has ``doc_id``, ``size``, ``sources``, ``copies`` and ``credited`` (the source
    each copy is attributed to). ``sources`` has ``source``, ``source_size``, ``target`` and
    ``routed``, which falls short of the target only if sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 42,
    max_patterns: int = 200_000,
) -> MixResult:
    """Sample ``share`` of the total size of ``docs`` (doc_id, size, sources), split by ``weights``.

    ``weights`` may be a callable that receives all sources, in code-point order with null last.
    Sources without a weight get no allocation. Each target is capped at ``max_repeats`` times its
    source's size, and no document is sampled more than ``max_repeats`` times.

    Null is treated as a regular source. Documents with no size or no sources are never sampled.
    Every row is a separate document, including duplicates, and empty input returns no rows. The
    flow is solved on one summary row per pattern; exceeding ``max_patterns`` raises an error.
    """
    sources = F.array_sort(F.array_distinct(F.coalesce("sources", F.array())))
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    sized_docs = number_duplicate_rows(
        docs.select("doc_id", size.alias("size"), F.to_json(sources).alias("pattern"))
    )
    patterns = _collect_membership_patterns(sized_docs, max_patterns)
    source_sizes = Counter()
    for pattern, summary in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, summary.words))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source))
        )

    supply = {pattern: summary.words for pattern, summary in patterns.items()}
    caps = {source: max_repeats * words for source, words in source_sizes.items()}
    targets = allocate_capped_targets(caps, weights, share * sum(supply.values()))
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_flow(supply, quotas, max_repeats)
    routed = Counter()
    for allocation in flow.values():
        routed.update(allocation)

    spark = docs.sparkSession
    plans = [
        _build_sampling_plan(summary, flow[pattern])
        for pattern, summary in patterns.items()
    ]
    report = [
        (source, source_sizes[source], targets[source], routed[source])
        for source in source_sizes
    ]
    selected = _sample_documents(
        sized_docs, F.broadcast(spark.createDataFrame(plans, PLANS_SCHEMA)), seed
    )
    return MixResult(selected, spark.createDataFrame(report, SOURCES_SCHEMA))


def _collect_membership_patterns(
    docs: DataFrame, max_patterns: int
) -> dict[MembershipPattern, Row]:
    totals = docs.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    summaries = totals.limit(max_patterns + 1).collect()
    if len(summaries) > max_patterns:
        raise QuotemillError(
            f"The sources overlap in more than {max_patterns} patterns"
        )
    return {
        tuple(json.loads(summary.pattern)): summary for summary in sorted(summaries)
    }


def _build_sampling_plan(summary: Row, allocation: Counter) -> tuple:
    """Assign each source a segment of the pattern's word offsets, which wrap around at ``tape``."""
    ends = accumulate(allocation.values())
    segments = [
        (source, end - words, end)
        for (source, words), end in zip(allocation.items(), ends)
    ]
    num_buckets = math.ceil(
        summary.rows / max(MIN_BUCKET_DOCUMENTS, math.isqrt(summary.rows))
    )
    return summary.pattern, max(summary.words, 1), num_buckets, segments


def _sample_documents(docs: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """Assign each document a word offset, and one copy for each time a segment covers that offset.

    A seeded hash distributes a pattern's n documents over about sqrt(n) consecutive buckets, which
    bounds the task size even for a skewed source or a heavily duplicated row. Only buckets that
    contain a segment boundary need sorting; all others are included or excluded as a whole.
    """
    bucketed = (
        docs.join(plans, "pattern")
        .withColumn("draw", F.xxhash64("doc_id", "size", "copy", F.lit(seed)))
        .withColumn("bucket", F.pmod("draw", "buckets"))
    )
    running_total = F.sum("words").over(Window.partitionBy("pattern").orderBy("bucket"))
    boundaries = "filter(transform(shares, s -> s.end % tape), c -> c - position BETWEEN 1 AND words - 1)"
    buckets = checkpoint_dataframe(
        bucketed.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("position", running_total - F.col("words"))
        .join(plans, "pattern")
        .selectExpr("pattern", "bucket", "position", f"{boundaries} AS cuts")
    )
    rows = bucketed.drop("copy", "tape", "buckets", "shares").join(
        buckets, ["pattern", "bucket"]
    )
    boundary_buckets = rows.filter("size(cuts) > 0").groupBy("pattern", "bucket")
    positioned = rows.filter("size(cuts) = 0").unionByName(
        boundary_buckets.applyInArrow(_line_up, rows.schema)
    )

    def count_passes(offset: Column) -> Column:
        return F.call_function(
            "div", offset - F.col("position") + F.col("tape") - 1, F.col("tape")
        )

    def attribute_copies(segment: Column) -> Column:
        passes = (count_passes(segment["end"]) - count_passes(segment["start"])).cast(
            "int"
        )
        return F.array_repeat(
            segment["source"], F.when(F.col("size") > 0, passes).otherwise(0)
        )

    credited = positioned.join(plans, "pattern").select(
        "doc_id",
        "size",
        F.from_json("pattern", "array<string>").alias("sources"),
        F.flatten(F.transform("shares", attribute_copies)).alias("credited"),
    )
    return credited.selectExpr(
        "doc_id", "size", "sources", "size(credited) AS copies", "credited"
    )


def _line_up(bucket: pa.Table) -> pa.Table:
    """Order a bucket so that a document ends near each segment boundary.

    Before each boundary, greedily place the documents that still fit, in seeded order, then fill
    any gap with the smallest remaining one. Each ``position`` is set to the document's midpoint.
    """
    bucket = bucket.sort_by([("draw", "ascending"), ("size", "ascending")])
    sizes, offset = bucket["size"].to_pylist(), bucket["position"][0].as_py()
    midpoints = {}

    def place_row(row: int) -> None:
        nonlocal offset
        midpoints[row], offset = offset + sizes[row] // 2, offset + sizes[row]

    def get_unplaced_rows() -> list[int]:
        return [row for row in range(len(sizes)) if row not in midpoints]

    for boundary in [*sorted(bucket["cuts"][0].as_py()), math.inf]:
        for row in get_unplaced_rows():
            if offset + sizes[row] <= boundary:
                place_row(row)
        if offset < boundary and get_unplaced_rows():
            place_row(min(get_unplaced_rows(), key=sizes.__getitem__))
    positions = pa.array([midpoints[row] for row in range(len(sizes))], pa.int64())
    return bucket.set_column(
        bucket.column_names.index("position"), "position", positions
    )
