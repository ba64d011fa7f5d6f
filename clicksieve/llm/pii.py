"""Detect and redact PII using only native Spark expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and context
words raise or lower each span's score. The patterns are possessive and anchored to the start of a run
of their characters. They match the same text as the naive patterns, in linear time and constant stack space.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.llm.expressions import let, prefix_scan, sanitize_text

# Context window around a span, in characters. It stops at any adjacent span of the same kind.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<start int, position int, end int, kind string, score double, first_byte int, end_byte int>>"

# Context words suggesting that a number is a non-personal identifier.
_NON_PII_WORDS = "order|invoice|serial|sku|isbn|tracking|version|release|build"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda span: F.length(_extract_digits(span)).between(min_digits, max_digits)


def passes_luhn(span: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum must be 0 mod 10."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.instr(F.lit("0516273849"), digit) - 1
        return F.when(index % 2 == 1, doubled).otherwise(digit.try_cast("int"))

    values = F.transform(F.split(F.reverse(_extract_digits(span)), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(span: Column) -> Column:
    """Validate the IBAN checksum: rotated left by four, with A-Z mapped to 10-35, the number must be 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_card(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda span: F.when(
        _has_digits(min_digits, max_digits)(span), passes_luhn(span)
    )


def _is_ip(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(span: Column) -> Column:
    """Check for eight groups of up to four hex digits, or three to seven groups with a single "::"."""
    n_groups = F.regexp_count(span, F.lit("[^:]+"))
    is_malformed = span.rlike("[^:]{5}|:::|::.*::|[^:]:$")
    return ~is_malformed & F.when(
        span.contains("::"), n_groups.between(3, 7)
    ).otherwise(n_groups == 8)


def _is_valid_ssn(span: Column) -> Column:
    return ~span.rlike("^(000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``needs`` is a prefilter: every match of ``pattern`` contains one of its characters, so other texts are
    skipped. Matches that pass the ``confirms`` validator get the base ``score``, adjusted by the pipe-separated
    context words in ``raised_by`` and ``lowered_by``. If ``always`` is set, spans are reported regardless of score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    raised_by: str
    lowered_by: str = _NON_PII_WORDS
    needs: str = "0123456789"
    always: bool = False


_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|kreditkarte|carte|tarjeta"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        0.7,
        raised_by="email|mail|mailto|contact|courriel|correo",
        lowered_by="git|ssh|npm",
        needs="@",
        always=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip,
        0.6,
        raised_by="ip|ipv4|address|host|client|login",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card(14, 19),
        0.7,
        _CARD_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digits(10, 15),
        0.6,
        _PHONE_WORDS,
        needs="+",
        always=True,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]*[0-9])[A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.7,
        raised_by="iban|bank|account|transfer|konto|compte|cuenta",
        lowered_by="serial|sku|tracking",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        0.5,
        "ssn|social security",
    ),
    Recognizer(
        "short_card",
        r"4(?<![0-9].)(?<![0-9][ -].)(?:[ -]?[0-9])++",
        _is_card(13, 13),
        0.4,
        _CARD_WORDS,
    ),
    # A card number directly followed by its expiry date or security code fails the checksum if matched as one number.
    Recognizer(
        "run_on_card",
        r"[2-6](?<![0-9].)(?<![0-9][ -].)[0-9]{3}(?:(?:[ -]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})(?=[ -][0-9])",
        passes_luhn,
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"[23Ff](?<!\w.)[0-9A-Fa-f]{3}:[0-9A-Fa-f:]{3,34}+(?![\w:])",
        _is_ipv6,
        0.6,
        raised_by="ip|ipv6|address|host|client|login",
        needs=":",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+().-].)(?<![0-9)] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9]|\w)",
        _has_digits(10, 12),
        0.3,
        _PHONE_WORDS,
    ),
)


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_SCHEMA)


def _contains_any(text: Column, characters: str) -> Column:
    return reduce(operator.or_, map(text.contains, characters))


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    def adjust_score(context: Column) -> Column:
        boost, penalty = (
            context.rlike(rf"(?U)\b({words})\b")
            for words in (recognizer.raised_by, recognizer.lowered_by)
        )
        score = recognizer.score + CONTEXT_WEIGHT * (
            boost.cast("int") - penalty.cast("int")
        )
        return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 6)

    context_window = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_BEFORE)), F.left(after, F.lit(CONTEXT_AFTER))
    )
    return let(F.lower(context_window), adjust_score)


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, position: int
) -> Column:
    """Return validated matches as spans, with offsets computed from prefix sums of match and gap lengths."""

    def locate_spans(segments: Column) -> Column:
        def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(
                segments.matches,
                lambda match, i: length_fn(F.get(segments.gaps, i)) + length_fn(match),
            )
            return prefix_scan(lengths, operator.add)

        def build_spans(offsets: Column) -> Column:
            def build_span(match: Column, i: Column) -> Column:
                end_character = F.get(offsets.characters, i + 1)
                end_byte = F.get(offsets.bytes, i + 1)
                fields = F.struct(
                    (end_character - F.length(match)).alias("start"),
                    F.lit(position).alias("position"),
                    end_character.alias("end"),
                    F.lit(recognizer.kind).alias("kind"),
                    _score(
                        recognizer, F.get(segments.gaps, i), F.get(segments.gaps, i + 1)
                    ).alias("score"),
                    (end_byte - F.octet_length(match)).alias("first_byte"),
                    end_byte.alias("end_byte"),
                )
                return F.when(recognizer.confirms(match), fields)

            return F.array_compact(F.transform(segments.matches, build_span))

        return let(
            F.struct(
                end_offsets(F.length).alias("characters"),
                end_offsets(F.octet_length).alias("bytes"),
            ),
            build_spans,
        )

    def locate_if_any_valid(matches: Column) -> Column:
        segments = F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        )
        return F.when(
            F.exists(matches, lambda match: recognizer.confirms(match)),
            let(segments, locate_spans),
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(let(matches, locate_if_any_valid), _empty_spans())


def _find_spans_with_offsets(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_prefilter: dict[str, list[Column]] = {}
    for position, recognizer in enumerate(recognizers):
        spans = _find_recognizer_spans(text, recognizer, position)
        accepted_spans = (
            spans
            if recognizer.always
            else F.filter(spans, lambda span: span.score >= min_score)
        )
        spans_by_prefilter.setdefault(recognizer.needs, []).append(accepted_spans)
    guarded_spans = (
        F.when(_contains_any(text, chars), F.concat(*spans))
        for chars, spans in spans_by_prefilter.items()
    )
    return F.sort_array(
        F.concat(*(spans.otherwise(_empty_spans()) for spans in guarded_spans))
    )


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the PII spans in a text as an array of structs with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are zero-based, in code points, and ``end`` is exclusive. Matches of one kind are leftmost
    and non-overlapping, and a match that fails validation is dropped entirely. Spans of different kinds
    may overlap. Results are sorted by ``start``, with ties broken by recognizer order.

    Null or empty text has no spans. Each row is processed independently and in full, regardless of length.
    """
    spans = let(
        sanitize_text(text),
        lambda sanitized: _find_spans_with_offsets(sanitized, recognizers, min_score),
    )
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )


def redact(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Replace each span from ``find_spans`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. Nulls and texts without spans are unchanged.
    """

    def replace_spans(sanitized: Column, spans: Column) -> Column:
        def join_segments(state: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                prev_end = F.get(state.covered, i)
                gap = F.substring(
                    state.data, prev_end + 1, span.first_byte - prev_end
                ).cast("string")
                return F.when(
                    span.first_byte >= prev_end,
                    F.concat(gap, F.lit("<"), F.upper(span.kind), F.lit(">")),
                )

            suffix = F.substr(state.data, F.element_at(state.covered, -1) + 1).cast(
                "string"
            )
            return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

        # Slice by byte offset: seeking to a byte takes constant time, unlike seeking to a code point.
        running_max_end = prefix_scan(spans.end_byte, F.greatest)
        return let(
            F.struct(
                sanitized.cast("binary").alias("data"), running_max_end.alias("covered")
            ),
            join_segments,
        )

    def redact_if_detected(sanitized: Column) -> Column:
        spans = _find_spans_with_offsets(sanitized, recognizers, min_score)
        return let(
            spans,
            lambda detected: F.when(
                F.size(detected) > 0, replace_spans(sanitized, detected)
            ),
        )

    return F.coalesce(let(sanitize_text(text), redact_if_detected), text)
