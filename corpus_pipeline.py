"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All stages except the last preserve the schema of ``docs``.
They treat null text as empty, treat rows with the same id as one document, and drop rows with a
null id. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import queries
from quotemill.llm.documents import select_documents
from quotemill.llm.exact_dedup import find_exact_duplicates
from quotemill.llm.simhash import find_simhash_duplicates
from quotemill.session import build_session
from quotemill.sources.scratch import checkpoint_dataframe


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the quality classifier trained on the labels in ``sf_dir``."""
    predictions = queries.judge_quality(docs, sf_dir)
    return select_documents(
        docs, predictions.selectExpr("doc_id", "accepted AS copies")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return select_documents(
        docs, find_exact_duplicates(docs).selectExpr("doc_id", "kept AS copies")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate cluster."""
    clusters = find_simhash_duplicates(docs)
    return select_documents(
        docs, clusters.selectExpr("doc_id", "doc_id = component_id AS copies")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting zero to three copies of each."""
    return select_documents(docs, queries.mix_by_source(docs).documents)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, including repeated rows, to a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_dataframe(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the places of the packed pieces"
    )
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
