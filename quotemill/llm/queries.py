"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

Functions that take ``(spark, data_dir)`` build reports over whole tables. Functions that take
``docs`` hold the settings shared by the reports and the corpus pipeline.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import QuotemillError
from quotemill.llm import warc
from quotemill.llm.documents import text_or_empty, word_count
from quotemill.llm.embedding_dedup import find_embedding_duplicates
from quotemill.llm.exact_dedup import find_exact_duplicates
from quotemill.llm.mixing import MixResult, mix_sources
from quotemill.llm.packing import pack_pieces
from quotemill.llm.personal_data import find_personal_data
from quotemill.llm.quality import classify_quality
from quotemill.llm.simhash import find_simhash_duplicates
from quotemill.llm.starter_urls import build_starter_urls
from quotemill.llm.tokens import tokenize_into_pieces
from quotemill.llm.toxicity import score_toxicity
from quotemill.llm.url_filter import Rule, classify_urls, train_url_model
from quotemill.queries.snapshot import SNAPSHOT_TIME, get_table_path
from quotemill.sources.scratch import new_scratch_folder

REPORTED_PII_KINDS = ("email", "ip", "card", "phone")
# Label -> (num_folds, holdout_fold). A document is held out if crc32(id) % num_folds == holdout_fold.
HOLDOUT_SPLITS = {"quality": (4, 2), "toxic": (5, 0)}
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
# Punctuation that the tokenizer above never merges with a preceding letter.
SPLIT_PUNCTUATION = ".,;:!?"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span counts and digest for the reported PII kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return find_personal_data(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in REPORTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*REPORTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group (ignoring whitespace) and the id to keep."""
    return find_exact_duplicates(load(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and list the records."""
    folder = new_scratch_folder(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(load(spark, data_dir, "pages"), SNAPSHOT_TIME),
        str(folder),
    )
    folder.remove_at_exit()
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(folder), payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, with 25% of the labels held out from training."""
    return judge_quality(load(spark, data_dir, "documents"), data_dir).select(
        "doc_id",
        held_out("quality"),
        "score",
        F.col("accepted").cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    mix = mix_by_source(load(spark, data_dir, "documents"))
    join_condition = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mix.documents.join(F.broadcast(mix.sources), join_condition).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine similarity >= 0.9) and its group."""
    return find_embedding_duplicates(load(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, with 20% of the labels held out."""

    def tag_evidence(feature_space: str, column_name: str) -> Column:
        return F.transform(
            column_name, lambda x: x.withField("over", F.lit(feature_space))
        )

    docs = load(spark, data_dir, "documents")
    labels = training_labels(spark, data_dir, "toxic")
    evidence = F.concat(
        tag_evidence("telling_terms", "evidence"),
        tag_evidence("all_words", "text_evidence"),
    )
    return score_toxicity(docs, labels).select(
        "doc_id",
        held_out("toxic"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.to_json(evidence).alias("evidence"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    return pack_documents(load(spark, data_dir, "documents"))


def simhash_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and group (Hamming distance <= 2)."""
    groups = find_simhash_duplicates(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the starter model."""
    model = train_url_model(build_starter_urls(spark))
    return classify_urls(load(spark, data_dir, "pages"), model, URL_RULES)


def judge_quality(docs: DataFrame, data_dir: str) -> DataFrame:
    """Classify ``docs`` with a model trained on the quality labels in ``data_dir``."""
    return classify_quality(
        docs, training_labels(docs.sparkSession, data_dir, "quality")
    )


def mix_by_source(docs: DataFrame) -> MixResult:
    """Resample ``docs`` to the same total word count, cycling source weights 1, 2, 3 in order."""

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    size = word_count(text_or_empty())
    sources = F.array(F.col("source").cast("string"))
    return mix_sources(
        docs.select("doc_id", size.alias("size"), sources.alias("sources")),
        assign_weights,
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise QuotemillError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    tokenizer_file = os.path.join(tokenizer_dir, TOKENIZER)
    pieces = tokenize_into_pieces(
        docs,
        tokenizer_file,
        SEQUENCE_TOKENS,
        END_ID,
        by_word=True,
        loose_marks=SPLIT_PUNCTUATION,
    )
    packed_df = pack_pieces(pieces.withColumn("ids", F.crc32("ids")), SEQUENCE_TOKENS)
    return packed_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids AS ids_crc32",
        "sequence_id",
        "offset",
        "copy",
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def held_out(label: str) -> Column:
    """Return whether a document is in the holdout set for ``label``, used to measure accuracy."""
    num_folds, holdout_fold = HOLDOUT_SPLITS[label]
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds == holdout_fold).alias(
        "held_out"
    )


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the documents in the training split."""
    labels = load(spark, data_dir, "labels").filter(~held_out(label))
    return labels.select("doc_id", F.col(label).alias("label"))
