"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

from clicksieve.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, evaluate_column

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, span: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", span)][::-1]
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return max(map(int, span.split("."))) <= 255
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def find_span_kinds_and_scores(spark, texts: list[str]) -> list[list[tuple]]:
    return [
        [(span.kind, span.score) for span in spans]
        for spans in evaluate_column(spark, texts, pii.find_spans("text"))
    ]


def test_base_recognizers_match_reference_patterns(spark):
    rng = Random(0)
    fragments = [
        *" .-+@_()\n🙂é",
        "a",
        "b.c",
        "x@y.z",
        "0",
        "1.2.3.4",
        "255",
        "256",
        "007",
        CARD,
        "+1 (555) 010-0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000000000000001.1.1.1",
        "99999999999999999999.1.1.1",
        "1.1.1.1.2.2.2.2.3",
    ]
    actual = evaluate_column(spark, texts, pii.find_spans("text", pii.BASE_RECOGNIZERS))
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        f"see {CARD}": [("card", 0.7)],
        f"my Credit card: {CARD}": [("card", 1.0)],
        f"order {CARD}": [("card", 0.4)],
        f"credit {'far ' * 20}{CARD}": [("card", 0.7)],
        "card 4111 1111 1111 1112": [],
        f"pay to {IBAN} NOW": [("iban", 0.7)],
        "DE89370400440532013000 (bank)": [("iban", 1.0)],
        "iban GB83 WEST 1234 5698 7654 32": [],
        "visa 4222222222222": [("short_card", 0.7)],
        "see 4222222222222": [],
        f"card {CARD} 12/27": [("run_on_card", 0.7)],
        "amex 3782 822463 10005 1234": [("run_on_card", 0.7)],
        f"rows {CARD} 12 27": [],
        "from 2001:db8::8a2e:370:7334.": [("ipv6", 0.6)],
        "client [2001:0db8:0:0:0:ff00:42:8329]:443": [("ipv6", 0.9)],
        "2025:03:04 12:30, face::add, 2001:db8::1::2, 2001:db8::12345": [],
        "ssn 123-45-6789": [("ssn", 0.8)],
        "ssn 666-45-6789, serial 123-45-6789": [],
        "call (555) 010-0199": [("local_phone", 0.6)],
        "recall 555-010-0199": [],
        "call +1 (555) 010-0199": [("phone", 0.9)],
    }
    assert dict(zip(cases, find_span_kinds_and_scores(spark, list(cases)))) == cases


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "🙂 é a@b.example, 10.0.0.1 ü": "🙂 é <EMAIL>, <IP> ü",
        "joe@10.0.0.1 and 10.0.0.1x@b.example!": "<EMAIL> and <EMAIL>!",
        f"{CARD}+1 555 010 0199": "<CARD><PHONE>",
        f"visa {CARD} 12/27 from 2001:db8::17": "visa <RUN_ON_CARD> 12/27 from <IPV6>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert evaluate_column(spark, list(cases), pii.redact("text")) == list(
        cases.values()
    )


def test_redact_avoids_stack_overflow_and_quadratic_time_on_large_inputs(spark):
    texts = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "é 10.0.0.1 " * 30_000,
    ]
    assert evaluate_column(spark, texts, pii.redact("text")) == [
        *texts[:3],
        "<EMAIL>",
        "é <IP> " * 30_000,
    ]


def test_edge_case_texts_yield_no_spans_without_python_udf_or_shuffle(spark):
    spans_df = (
        make_texts_df(spark, EDGE_CASE_TEXTS * 2)
        .selectExpr("text", "1 as span", "2 as x")
        .select(pii.find_spans("text"))
    )
    assert spans_df.collect() == [([],)] * 2 * len(EDGE_CASE_TEXTS)
    assert not re.search(
        "EvalPython|Exchange", spans_df._jdf.queryExecution().executedPlan().toString()
    )


def test_personal_data_counts_and_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    ):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(queries.personal_data(spark, sample_dir).collect()) == sorted(
        expected
    )
