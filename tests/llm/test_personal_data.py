"""Tests for PII detection. All addresses, account numbers and phone numbers are synthetic."""

import hashlib
import random
import re

import pytest

from quotemill.llm import queries
from quotemill.llm.personal_data import find_personal_data
from tests.llm.corpus import documents, read_document_texts
from tests.support.builders import collect_records


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_products = (
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        13 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(x, 10)) for x in luhn_products) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "@",
        lambda match: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        ".",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", "", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, required_substring, is_valid) in REFERENCE_RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_regex_search(spark, corpus_dir):
    texts = read_document_texts(corpus_dir)
    report = queries.personal_data_report(spark, corpus_dir).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for doc_id, *counts, digest, serialized_spans in report:
        spans = find_reference_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert serialized_spans == ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_fuzzed_input_matches_reference_patterns(spark):
    fragments = [
        *"0125..  -+_@(a😀\n",
        "a@b.c",
        "1.2.3",
        ".256",
        ".0004",
        "+49 301",
        "4111 " * 3,
    ]
    fragments += ["4111111111111111", "5550100"]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([5, 30]))) for _ in range(1500)
    ]
    texts.append("".join(rng.choices(fragments, k=60_000)))
    rows = collect_records(find_personal_data(documents(spark, texts)), "doc_id")
    for text, row in zip(texts, rows, strict=True):
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert spans == find_reference_spans(text), text
        redacted_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        remaining_text = "".join(
            char for offset, char in enumerate(text) if offset not in redacted_offsets
        )
        assert re.sub("<[a-z]+>", "", row["redacted_text"]) == remaining_text


REDACTION_CASES = [
    ("pay DE89 3704 0044 0532 0130 00 now", "pay <iban> now", [0.8]),
    ("IBAN: GB82WEST12345698765432.", "IBAN: <iban>.", [1.0]),
    ("IBAN: GB82WEST12345698765433.", None, []),
    ("IBAN BE68 5390 0754 7034 BIC GKCCBEBB", "IBAN <iban> BIC GKCCBEBB", [1.0]),
    ("ES9121000418450200051332 EUR 20", "<iban> EUR 20", [0.8]),
    ("AT61 1904 3002 3457 3201 2024", "<iban> 2024", [0.8]),
    ("BE68539007547034 BE68539007547034", "<iban> <iban>", [0.8, 0.8]),
    ("BE68 5390 0754 7035 BIC", None, []),
    ("to ZZ70 WEST 1234 5678 AB", "to <iban>", [0.8]),
    ("4111-1111-1111-1112", None, []),
    ("4111-1111-1111-1111", "<card>", [0.7]),
    ("4111-1111-1111-1111 (Visa)", "<card> (Visa)", [1.0]),
    ("version 1.2.3.4", "version <ip>", [0.5]),
    ("part 078-05-1120", None, []),
    ("SSN 078-05-1120", "SSN <ssn>", [0.7]),
    ("SSN 000-05-1120", None, []),
    ("SSN" + " far" * 20 + " 078-05-1120", None, []),
    ("hotel (555) 010-0199", None, []),
    ("TÉLÉPHONE (555) 010-0199", "TÉLÉPHONE <local_phone>", [0.6]),
    ("call +1 (555) 010-0199", "call <phone>", [1.0]),
    ("😀 me@10.0.0.1, you@b.org", "😀 <email>, <email>", [0.8, 0.8, 0.7]),
]


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    result_df = find_personal_data(
        documents(spark, (text for text, _, _ in REDACTION_CASES))
    )
    for (text, redacted, scores), row in zip(
        REDACTION_CASES, collect_records(result_df, "doc_id"), strict=True
    ):
        assert row["redacted_text"] == (redacted or text)
        assert [span["score"] for span in row["spans"]] == pytest.approx(scores), text


def test_report_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    report_df = queries.personal_data_report(spark, sample_dir)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)
