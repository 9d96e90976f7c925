"""Language-agnostic document statistics that distinguish prose from low-quality text."""

import math
import unicodedata
import zlib
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHARACTER_CLASSES = (
    "capital",
    "letter",
    "digit",
    "space",
    "pause",
    "exclamation",
    "symbol",
)
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
    "compressed_share",
    *(f"root_{char_class}_share" for char_class in CHARACTER_CLASSES),
)
PAUSES = ".,;:'\"-()’“”«»。，、"
EXCLAMATIONS = "!?¡¿！？"
TERMINAL_PUNCTUATION = tuple('.!?"”»。！？')


def text_statistics(text: Column) -> Column:
    """Return the values of ``STATISTICS`` as an array column; an empty text yields all zeros."""

    @F.arrow_udf("array<float>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        class_cache = _CharacterClassCache()
        return pa.array(
            (_compute_statistics(text.as_py(), class_cache) for text in texts),
            pa.list_(pa.float32()),
        )

    return statistics_udf(text.cast("binary"))


class _CharacterClassCache(dict):
    """Maps a code point to its index in ``CHARACTER_CLASSES``, computed on first access."""

    def __missing__(self, code_point: int) -> int:
        character = chr(code_point)
        class_matches = (
            character.isupper(),
            unicodedata.category(character)[0] in "LM",
            character.isnumeric(),
            character.isspace(),
            character in PAUSES,
            character in EXCLAMATIONS,
            True,
        )
        return self.setdefault(code_point, class_matches.index(True))


def _compute_statistics(
    encoded: bytes, class_cache: _CharacterClassCache
) -> list[float]:
    text = encoded.decode(errors="replace")
    words = encoded.lower().split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    code_points, counts = np.unique_counts(
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    )
    class_indices = np.fromiter(
        map(class_cache.__getitem__, code_points.tolist()), np.intp
    )
    class_counts = np.bincount(class_indices, counts, len(CHARACTER_CLASSES))
    return [
        math.log1p(len(words)),
        math.log1p(_safe_ratio(len(text), len(words))),
        math.log1p(_safe_ratio(len(words), len(lines))),
        _safe_ratio(len(word_counts), len(words)),
        _safe_ratio(max(word_counts.values(), default=1) - 1, len(words)),
        _safe_ratio(sum(map(eq, words, words[1:])), len(words)),
        _safe_ratio(len(lines) - len(set(lines)), len(lines)),
        _safe_ratio(
            sum(line.endswith(TERMINAL_PUNCTUATION) for line in lines), len(lines)
        ),
        min(1.0, _safe_ratio(len(zlib.compress(encoded, 1)), len(encoded))),
        *np.sqrt(class_counts / max(len(text), 1)).tolist(),
    ]


def _safe_ratio(numerator: int, denominator: int) -> float:
    return numerator / denominator if denominator else 0.0
