"""Finding and masking personal data, with SQL functions alone and without a shuffle.

A regular expression proposes spans, a validator confirms them, and words nearby move their score.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm import validators
from quotemill.llm.arrays import let, prefix_scan
from quotemill.llm.documents import text_or_empty

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT_BONUS, OPPOSITION_PENALTY = 0.3, 0.2

# The countries whose IBANs have each length, as registered under ISO 13616.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# What follows the check digits. The country's own length is tried first, so that a currency or a
# year after the number is not read as part of it; then any length, for other countries.
IBAN_ACCOUNT_PATTERNS = (
    *(
        rf"(?<=(?:{countries.replace(' ', '|')})..)(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    r"(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    ``pattern`` is a Java expression that never matches the empty text. A match that ``confirm``
    accepts starts at ``score``; a ``supporting`` word nearby raises that, an ``opposing`` one
    lowers it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()


# Look-behinds and possessive repeats do not change what these patterns match. They keep matching
# linear, and off the stack, on very long runs of letters or digits. The first five kinds pass the
# default threshold in any context; the others look like ordinary numbers and need support.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        score=0.8,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        validators.is_ip_address,
        score=0.7,
        supporting=("ip", "address", "host", "server", "client"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        validators.is_card_number,
        score=0.7,
        supporting=(
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=("isbn", "order", "serial", "tracking"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        validators.is_phone_number,
        score=0.7,
        supporting=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
    ),
    Recognizer(
        "iban",
        rf"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{'|'.join(IBAN_ACCOUNT_PATTERNS)})\b",
        validators.is_iban,
        score=0.8,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        validators.is_social_security_number,
        score=0.4,
        supporting=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[0(](?<![0-9+.].)(?<![0-9][\x20-].)[0-9][\x20().0-9-]{7,16}[0-9](?![0-9])",
        validators.is_phone_number,
        score=0.3,
        supporting=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        opposing=("order", "invoice"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``spans`` and ``redacted_text``.

    Rows are judged one by one, so a repeated row is repeated and a null id passes through. A null
    or empty text has no spans, and an empty table gives no rows.
    """
    spans = find_personal_data_spans(text_or_empty(), recognizers, min_score)
    found = docs.select("doc_id", "text", spans.alias("spans"))
    masked = redact(text_or_empty(), F.col("spans"))
    return found.select("doc_id", "spans", masked.alias("redacted_text"))


def find_personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The spans (kind, start, end, score) of a text, in the recognizers' order and then by start.

    Positions count code points from 0, and the end is exclusive. Each kind takes its leftmost
    matches that do not overlap, and a match that fails is not tried again shorter. Spans of
    different kinds may overlap.
    """
    spans = F.concat(
        *(_find_confirmed_spans(text, recognizer) for recognizer in recognizers)
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def redact(text: Column, spans: Column) -> Column:
    """The text with ``<kind>`` for each span; spans that overlap become one, named by the first."""

    def masked(letters: Column, ordered: Column) -> Column:
        def pieces(covered: Column) -> Column:
            def up_to(span: Column, i: Column) -> Column:
                clear = F.slice(letters, covered[i] + 1, span["start"] - covered[i])
                piece = F.concat(
                    F.array_join(clear, ""), F.lit("<"), span["kind"], F.lit(">")
                )
                return F.when(span["start"] >= covered[i], piece)

            rest = F.substr(text, F.element_at(covered, -1) + 1)
            return F.concat(F.array_join(F.transform(ordered, up_to), ""), rest)

        return let(prefix_scan(ordered["end"], F.greatest), pieces)

    by_start = F.array_sort(spans, lambda left, right: left["start"] - right["start"])
    result = let(
        F.split(text, ""), lambda letters: let(by_start, lambda it: masked(letters, it))
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)


def _find_confirmed_spans(text: Column, recognizer: Recognizer) -> Column:
    """One element per match: its span, or null if it is not confirmed.

    No SQL function gives the positions of all matches, but the text is gap, match, gap, match and
    so on, so they are the running totals of those lengths.
    """

    def located(matches: Column, gaps: Column) -> Column:
        def span(match: Column, i: Column, end: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i])
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                _score(recognizer, before, gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(match), fields)

        steps = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(steps, lambda total, step: total + step),
            lambda ends: F.transform(
                matches, lambda match, i: span(match, i, ends[i + 1])
            ),
        )

    def spans(matches: Column) -> Column:
        found = let(
            F.split(text, recognizer.pattern), lambda gaps: located(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.confirm), found).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), spans)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(after, F.lit(CONTEXT_AFTER))
    )

    def mentions(words: Sequence[str]) -> Column:
        either = "|".join(map(re.escape, words))
        return (
            context.rlike(rf"(?iU)\b(?:{either})\b").cast("int") if words else F.lit(0)
        )

    support = mentions(recognizer.supporting)
    opposition = mentions(recognizer.opposing)
    score = recognizer.score + SUPPORT_BONUS * support - OPPOSITION_PENALTY * opposition
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)
