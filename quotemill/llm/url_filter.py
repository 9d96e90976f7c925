"""Classify URLs by rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and scores are all SQL expressions. Classification takes one pass, no shuffle.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import let
from quotemill.llm.documents import text_or_empty
from quotemill.sources.scratch import cached

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
MOMENTUM = 0.9


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for ``host`` and all its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("A verdict is either allow or block")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches ``host`` and ``path``."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: Sequence[float]

    def chance(self, buckets: Column) -> Column:
        """Return the probability of label 1 for a URL whose n-grams hash to ``buckets``."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-total * _feature_value(buckets)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify ``pages`` (page_id, url) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``. The longest
    matching rule takes precedence, and block rules win ties. If no rule matches, a URL is blocked
    when its score exceeds ``threshold``. A URL that is null or has no ``://`` gets an empty host
    and path and scores 0.5. Rows are classified independently, so duplicates are preserved, and
    empty input returns no rows.
    """
    host, path = F.col("host"), F.col("path")
    decisions = (
        F.when(rule.fits(host, path), F.array(F.lit(str(rule)), F.lit(rule.verdict)))
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
        )
    )
    decision = F.coalesce(*decisions, F.lit(None).cast("array<string>")).alias(
        "decision"
    )
    score = let(hashed_ngrams(host, path, len(model.weights)), model.chance).alias(
        "score"
    )
    scored = pages.select("page_id", *split_url(text_or_empty("url"))).select(
        "*", decision, score
    )
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("decision")[0].alias("rule"),
        F.coalesce(F.col("decision")[1], model_verdict).alias("verdict"),
        "score",
    )


def train_url_model(
    labelled: DataFrame,
    num_buckets: int = 2**15,
    steps: int = 25,
    step_size: float = 4.0,
    max_examples: int = 50_000,
) -> UrlModel:
    """Train the model on at most ``max_examples`` rows of ``labelled`` (url, label: 1 to block).

    Each gradient descent step is one aggregation, and stopping after ``steps`` regularizes the
    weights. Rows with labels other than 0 or 1 are ignored; if none remain, every URL scores 0.5.
    """
    valid_rows = labelled.filter("label IN (0, 1)").select(
        text_or_empty("url").alias("url"), "label"
    )
    sample = (
        valid_rows.orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
        .coalesce(1)
    )
    ngrams = hashed_ngrams(*split_url(F.col("url")), num_buckets).alias("buckets")
    weights = [0.0] * num_buckets
    velocity = [0.0] * num_buckets
    with cached(sample.select("label", ngrams)) as examples:
        num_examples = examples.count()
        for _ in range(steps):
            error = UrlModel(weights).chance(F.col("buckets")) - F.col("label")
            gradients = examples.withColumn(
                "slope", error * _feature_value(F.col("buckets"))
            )
            bucket_gradients = gradients.select(
                F.explode("buckets").alias("bucket"), "slope"
            )
            for bucket, gradient in (
                bucket_gradients.groupBy("bucket").sum("slope").collect()
            ):
                velocity[bucket] = (
                    MOMENTUM * velocity[bucket] - step_size * gradient / num_examples
                )
                weights[bucket] += velocity[bucket]
    return UrlModel(tuple(weights))


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` after the first ``://``, and the ``path`` after it."""
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def hashed_ngrams(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the hash bucket of each character n-gram of the host and path.

    Case and separators are normalized, so a word yields the same n-grams anywhere in the URL.
    """

    def hash_ngrams_of_length(chars: Column, length: int) -> Column:
        slice_hashes = F.transform(
            chars, lambda _, i: F.hash(F.slice(chars, i + 1, length))
        )
        return F.slice(
            slice_hashes, 1, F.greatest(F.size(chars) - length + 1, F.lit(0))
        )

    normalized = F.regexp_replace(
        F.lower(F.concat(F.lit("."), host, path)), r"[^\p{L}\p{N}]+", "."
    )
    hashes = let(
        F.split(normalized, ""),
        lambda chars: F.concat(
            *(hash_ngrams_of_length(chars, length) for length in NGRAM_LENGTHS)
        ),
    )
    return F.transform(hashes, lambda value: F.pmod(value, F.lit(num_buckets)))


def _feature_value(buckets: Column) -> Column:
    """Return the per-n-gram value that gives a URL's feature vector an L2 norm of about 1."""
    return 1 / F.sqrt(F.greatest(F.size(buckets), F.lit(1)))
