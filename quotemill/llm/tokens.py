"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.llm.documents import text_or_empty

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_BATCH_SIZE = 256
WORD_BATCH_SIZE = 256
# Text chunk and word cache size limits. They trade memory for speed and do not affect results.
TEXT_BYTES_AT_ONCE = 4 * 2**20
REMEMBERED_BYTES = 24 * 2**20
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_string(), "ids": pa.list_(pa.uint32())}
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    loose_marks: str = "",
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id``, and split into pieces of ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32). Only a document's last piece can be shorter than ``capacity``. A null
    or empty text yields just the end id. Rows are processed independently, so duplicate rows and
    null ids are preserved.

    Set ``by_word`` if the tokenizer drops whitespace and no token spans it. Each worker then
    caches recent words and encodes only cache misses, which produces the same ids much faster. To
    improve the hit rate, pass ``loose_marks``: ASCII punctuation that the tokenizer splits from a
    preceding letter, as if a space were between them.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    if not loose_marks.isascii():
        raise ValueError("Loose marks must be ASCII characters")
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Broadcast the tokenizer so each worker builds it once. Building one per task would leak memory.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encode = partial(_encode_by_word, loose_marks=loose_marks) if by_word else _encode
    tokenize_batches = partial(
        _tokenize_and_split,
        tokenizer=broadcast_tokenizer,
        capacity=capacity,
        end_id=end_id,
        encode=encode,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, PIECES_SCHEMA)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    capacity: int,
    end_id: int,
    encode: Callable[[Tokenizer, pa.Array], Iterator[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    field_types = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    row_type = pa.struct({**field_types, "ids": pa.binary()})
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    id_size = TOKEN_ID_DTYPE.itemsize
    for batch in batches:
        encoded = encode(tokenizer.value, batch["text"])
        for doc_ids in _iter_slices(batch["doc_id"], DOCUMENT_BATCH_SIZE):
            rows = []
            for doc_id, ids in zip(doc_ids.to_pylist(), encoded):
                packed = ids.tobytes() + end_bytes
                for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
                    piece_bytes = packed[start * id_size : (start + capacity) * id_size]
                    rows.append(
                        (doc_id, piece, start, len(piece_bytes) // id_size, piece_bytes)
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
        # Workers are reused across tasks, and Arrow's pool would retain this batch's memory.
        encoded.close()
        pa.default_memory_pool().release_unused()


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.array(
            tokenizer.encode(text.as_py(), add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, loose_marks: str = ""
) -> Iterator[np.ndarray]:
    for chunk in _parts(texts):
        vocabulary, documents = _dictionary_encode_words(
            _separate_punctuation(chunk, loose_marks)
        )
        vocab_token_ids = _encode_words_cached(tokenizer, vocabulary)
        for doc_batch in _iter_slices(documents, DOCUMENT_BATCH_SIZE):
            token_ids = vocab_token_ids.take(doc_batch.flatten())
            word_offsets = doc_batch.offsets.to_numpy()
            token_offsets = token_ids.offsets.to_numpy()[word_offsets - word_offsets[0]]
            yield from np.split(token_ids.values.to_numpy(), token_offsets[1:-1])


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split into similarly sized chunks of whole texts, up to about ``TEXT_BYTES_AT_ONCE`` each."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    target_offsets = np.linspace(0, sizes.sum(), sizes.sum() // TEXT_BYTES_AT_ONCE + 2)
    boundaries = np.unique(sizes.cumsum().searchsorted(target_offsets, "right"))
    return (texts[start:end] for start, end in pairwise(boundaries.tolist()))


def _separate_punctuation(texts: pa.Array, punctuation: str) -> pa.LargeStringArray:
    """Insert a space before each ``punctuation`` character that follows an ASCII letter."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_punctuation = np.zeros_like(data[1:], bool)
    for byte in punctuation.encode():
        is_punctuation |= data[1:] == byte
    (preceding_positions,) = is_punctuation.nonzero()
    insert_positions = (
        preceding_positions[np.strings.isalpha(data[preceding_positions].view("S1"))]
        + 1
    )
    buffers = (
        offsets + insert_positions.searchsorted(offsets),
        np.insert(data, insert_positions, ord(" ")),
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _encode_words_cached(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each of the distinct ``words``, using an LRU cache.

    The cache is stored on the tokenizer, so it lives as long as the worker keeps the tokenizer.
    """
    cache = vars(tokenizer).pop("spellings", _WORD_CACHE_SCHEMA.empty_table())
    word_indices = pc.index_in(cache["word"], words)
    hit_indices = word_indices.drop_null().to_numpy()
    is_miss = np.ones(len(words), bool)
    is_miss[hit_indices] = False
    cached_ids = cache["ids"].filter(word_indices.is_valid()).chunks
    new_ids = [
        _encode_words(tokenizer, word_batch)
        for word_batch in _iter_slices(words.filter(is_miss), WORD_BATCH_SIZE)
    ]
    order = np.append(hit_indices, is_miss.nonzero()).argsort()
    ids = pa.concat_arrays([*cached_ids, *new_ids]).take(order)

    recent_entries = pa.table([words, ids], schema=_WORD_CACHE_SCHEMA)
    cache = pa.concat_tables([recent_entries, cache.filter(word_indices.is_null())])
    while cache.nbytes > REMEMBERED_BYTES:
        cache = cache[: len(cache) * 15 // 16]
    vars(tokenizer)["spellings"] = cache
    return ids


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words of ``texts``, and each text as a list of indices into them."""
    words = pc.ascii_split_whitespace(texts)
    encoded = words.values.dictionary_encode()
    return encoded.dictionary, pa.ListArray.from_arrays(words.offsets, encoded.indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return each word's token ids, encoding all words in one call and splitting by offset."""
    encoding = tokenizer.encode(" ".join(words.to_pylist()), add_special_tokens=False)
    word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
    token_offsets = np.searchsorted(
        [start for start, _ in encoding.offsets], word_starts
    )
    return pa.ListArray.from_arrays(
        token_offsets.astype(np.int32), np.array(encoding.ids, TOKEN_ID_DTYPE)
    )


def _iter_slices(array: pa.Array, length: int) -> Iterator[pa.Array]:
    return (array.slice(start, length) for start in range(0, len(array), length))
