"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support.builders import make_df

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Column names the operators use internally, added to every edge-case table to test for collisions.
CONFLICTING_COLUMN_NAMES = """
    score label copies count size sources kept keep_id spans chunk fingerprint node host path
    payload date piece length offset document place held_out component_id a.b
""".split()


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    return make_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str]:
    """Return document texts keyed by ID, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or "" for row in read_table(data_dir, "documents")
    }


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ta ne ri so lu mé ka vo pi den".split()
    ranks = (str(int(1000 ** rng.random())) for _ in range(num_words))
    words = ["".join(syllables[int(digit)] for digit in rank) for rank in ranks]
    sentences = (
        " ".join(words[start : start + 12]).capitalize()
        for start in range(0, num_words, 12)
    )
    return "".join(
        sentence + rng.choice([". ", ".\n"]) for sentence in sentences
    ).strip()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def write_corpus_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all four tables with the conflicting columns added; omitted tables are written empty."""
    for name, column_types in SCHEMAS.items():
        schema = pa.schema(
            column_types | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
        )
        records = [
            dict(zip(schema.names, [*row, *CONFLICTING_COLUMN_NAMES]))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows with nulls, empty and very long texts, duplicates, ties and unusual characters."""
    long_text = generate_text(1, 60_000)
    texts = [
        *(
            None,
            "",
            " \t\r\n\x0b\x0c",
            "one",
            "One  two",
            "one two",
            "onetwo",
            "\u00a0\x1c\x85\0",
        ),
        *(
            "😀 É İ ß J\u030c a@b.co",
            "it's <|endoftext|> 12's ΟΔΟΣ",
            "x" * 30_000,
            "7" * 30_000,
        ),
        *(
            long_text,
            long_text.replace(" ", "  "),
            long_text + " +1 (555) 010-0000 10.0.0.1",
        ),
        *[generate_text(2)] * 12,
        *(generate_text(seed, 40 * seed) for seed in range(3, 20)),
    ]
    sources = ["b", "a", None, "b", "Z", "b", "é", "", "😀", "\uff21"]
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n\0" * 50
    htmls = [
        None,
        "",
        "small",
        "small",
        page,
        page,
        page,
        "x" * 999,
        "x" * 999,
        "é" * 500,
    ]
    urls = [
        *(
            None,
            "",
            "no scheme",
            "http://NET/",
            "http://a.net",
            "https://Example.NET/en/a?b#c",
        ),
        *(
            "http://notexample.net/en/",
            "x://a.example.com/de/\r\nb",
            "http://É.org/fr/",
            "://",
        ),
        *(
            "http://a.org?/fr/",
            "http://example.com:80/de/",
            "http://a.net/" + "b" * 100_000,
        ),
    ]
    base, other = np.random.default_rng(0).standard_normal((2, 8)).tolist()
    vectors = [
        None,
        [],
        [0.0] * 8,
        [None, *base[1:]],
        [np.nan] * 8,
        [np.inf, *base[1:]],
    ] * 2
    vectors += [
        base,
        base,
        [1e30 * x for x in base],
        [-x for x in base],
        other,
        base[:4],
        [1.0],
    ]
    return {
        "documents": [(i - 3, text, sources[i % 10]) for i, text in enumerate(texts)],
        "labels": [
            (i, [1, 1, 0, None][i % 4], [0, None, 0, 0, 1][i % 5])
            for i in range(-3, 60)
        ],
        "pages": [
            (i - 3, *row) for i, row in enumerate(zip(urls, [*htmls, *htmls[-1:] * 3]))
        ],
        "embeddings": [(i - 3, vector) for i, vector in enumerate(vectors)],
    }
