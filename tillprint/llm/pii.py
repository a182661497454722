"""PII detection and redaction, using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their scores. The patterns use possessive quantifiers and start only where a match
is possible, so long runs of digits or letters cannot overflow the stack or take quadratic time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillprint.functions.expressions import (
    array,
    case_when,
    literal,
    named_exprs,
    struct,
)
from tillprint.llm.corpus import (
    unpack_documents,
    regex_find_all,
    select_texts,
    pack_documents,
)
from tillprint.operators.joins import join_low_skew

MIN_SCORE = 0.5
CONTEXT_WINDOW_CHARS = 40
CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Context words that suggest a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "test",
    "version",
    "isbn",
    "serial",
    "order",
    "invoice",
    "tracking",
)

# Validators are SQL predicates over a span's ``value`` and ``digits`` (the value with non-digits removed).
LUHN_CHECK = """aggregate(
    sequence(1, length(digits)), 0,
    (total, place) -> total + if(place % 2 = 1, ascii(substr(digits, -place, 1)) - 48,
                                 array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[ascii(substr(digits, -place, 1)) - 48])
) % 10 = 0"""
MOD_97_CHECK = """aggregate(
    regexp_extract_all(concat(substr(value, 5), left(value, 4)), '[0-9A-Z]', 0), 0,
    (rest, symbol) -> if(symbol <= '9', rest * 10 + ascii(symbol) - 48, rest * 100 + ascii(symbol) - 55) % 97
) = 1"""
IPV4_OCTET_CHECK = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
)

# Maps each IBAN length to the country codes that use it.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}


def _iban_pattern() -> str:
    """Build a regex for IBANs written in groups of four or without spaces.

    The country code determines the length, so the match does not consume a following word.
    """
    alternatives = []
    for length, countries in IBAN_LENGTHS.items():
        n_groups, remainder = divmod(length - 4, 4)
        tail = f" ?[0-9A-Z]{{{remainder}}}" if remainder else ""
        alternatives.append(
            f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{{n_groups}}}{tail}"
        )
    return f"(?=[A-Z]{{2}}[0-9])(?<![0-9A-Za-z])(?:{'|'.join(alternatives)})(?![0-9A-Za-z])"


def _digit_check_expr(min_digits: int, max_digits: int, check: str = "true") -> str:
    return f"CASE WHEN length(digits) BETWEEN {min_digits} AND {max_digits} THEN {check} ELSE false END"


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one PII format."""

    name: str
    kind: str
    pattern: str
    #: A cheap prefilter regex that every match contains. Texts without it skip the full pattern.
    hint: str
    validator: str
    #: The base score of a validated span, before context adjustments.
    score: float
    #: Context words that boost the score.
    cues: tuple[str, ...]


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "payment",
)
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")
_IP_CONTEXT_WORDS = ("ip", "host", "client", "server", "address")

# High-confidence formats that score at least MIN_SCORE even with negative context.
CORE_RECOGNISERS = (
    Recogniser(
        "email",
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        "true",
        0.9,
        ("email", "e-mail", "mail", "contact", "write"),
    ),
    Recogniser(
        "ipv4",
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        r"\.[0-9]",
        IPV4_OCTET_CHECK,
        0.75,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "card",
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _digit_check_expr(16, 19, LUHN_CHECK),
        0.8,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "international phone",
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        _digit_check_expr(8, 15),
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Additional formats. Those with a base score below MIN_SCORE need a context word to be reported.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "ipv6",
        "ip",
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z]|:[0-9A-Fa-f:])",
        ":[0-9A-Fa-f]",
        "CASE regexp_count(value, '::') WHEN 0 THEN regexp_count(value, ':') = 7"
        " WHEN 1 THEN regexp_count(value, ':') <= 7 ELSE false END",
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recogniser(
        "short card",
        "card",
        r"[3-6](?<![0-9+][3-6])(?<![0-9][ -][3-6])(?:[ -]?[0-9])++",
        "[0-9]{4}",
        _digit_check_expr(13, 15, LUHN_CHECK),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "national phone",
        "phone",
        r"(?=[(0-9])(?<![0-9A-Za-z+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]{3}[ .-][0-9]{4}",
        "digits RLIKE '^[2-9]..[2-9]'",
        0.35,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "iban",
        "iban",
        _iban_pattern(),
        "[A-Z][0-9]{2}",
        MOD_97_CHECK,
        0.9,
        ("iban", "account", "bank", "transfer"),
    ),
    Recogniser(
        "social security number",
        "ssn",
        r"(?=[0-9])(?<![0-9A-Za-z+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
        "-[0-9]{2}-",
        "NOT value RLIKE '^(000|666|9)|-00-|0000$'",
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
)

RECOGNISERS = CORE_RECOGNISERS + EXTENDED_RECOGNISERS


def _case_by_recogniser(recognisers: Sequence[Recogniser], build_expr) -> str:
    return case_when(
        (f"recogniser = {literal(recogniser.name)}", build_expr(recogniser))
        for recogniser in recognisers
    )


def _context_match_expr(words: Sequence[str]) -> str:
    pattern = rf"(?i)\b(?:{'|'.join(words)})\b"
    return f"context RLIKE {literal(pattern)}" if words else "false"


def _find_candidate_spans(
    texts: DataFrame, recognisers: Sequence[Recogniser]
) -> DataFrame:
    """Return every regex match with its context and end offset.

    Spark's regex functions do not return the offsets of all matches, so they are computed as a
    running sum of the gap and match lengths.
    """
    result_structs = [
        struct(
            recogniser=literal(recogniser.name),
            found=f"found_{index}",
            gaps=f"if(array_size(found_{index}) > 0, split(text, {literal(recogniser.pattern)}, -1), NULL)",
        )
        for index, recogniser in enumerate(recognisers)
    ]
    match_exprs = {
        f"found_{index}": f"if(text RLIKE {literal(recogniser.hint)}, {regex_find_all('text', recogniser.pattern)}, NULL)"
        for index, recogniser in enumerate(recognisers)
    }
    matches_with_gaps = (
        "arrays_zip(found, slice(gaps, 1, size(found)), slice(gaps, 2, size(found)))"
    )
    running_window = "OVER (PARTITION BY doc_id, recogniser ORDER BY match_no ROWS UNBOUNDED PRECEDING)"
    return (
        texts.select("*", *named_exprs(**match_exprs))
        .selectExpr("doc_id", f"inline({array(result_structs)})")
        .selectExpr(
            "doc_id",
            "recogniser",
            f"posexplode({matches_with_gaps}) AS (match_no, match)",
        )
        .selectExpr(
            "* EXCEPT (match)",
            "match.found AS value",
            "match.`1` AS before",
            "match.`2` AS after",
        )
        .selectExpr(
            "* EXCEPT (before, after)",
            "length(before) + length(value) AS advance",
            f"concat(right(before, {CONTEXT_WINDOW_CHARS}), ' ', left(after, {CONTEXT_WINDOW_CHARS})) AS context",
        )
        .selectExpr("*", f"sum(advance) {running_window} AS end")
    )


def find_pii(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``recogniser``, ``start``, ``end``, ``value`` and ``score`` for every PII span.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each recogniser takes its
    leftmost non-overlapping matches; substrings of a match that fails validation are not retried.
    Spans from different recognisers may overlap. ``min_score`` is inclusive. Null and empty texts
    produce no rows. See :mod:`~tillprint.llm.corpus` for how duplicate rows and extra columns are
    handled.
    """
    boosted_score = _case_by_recogniser(
        recognisers,
        lambda r: f"{r.score} + if({_context_match_expr(r.cues)}, {CONTEXT_BOOST}, 0)",
    )
    score = f"double(least(1, greatest(0, {boosted_score} - if({_context_match_expr(NEGATIVE_CONTEXT_WORDS)}, {NEGATIVE_CONTEXT_PENALTY}, 0))))"
    return (
        _find_candidate_spans(select_texts(documents), recognisers)
        .selectExpr("*", "regexp_replace(value, '[^0-9]', '') AS digits")
        .filter(_case_by_recogniser(recognisers, lambda r: r.validator))
        .select(
            "doc_id",
            *named_exprs(
                kind=_case_by_recogniser(recognisers, lambda r: literal(r.kind))
            ),
            "recogniser",
            *named_exprs(start="end - length(value)"),
            "end",
            "value",
            *named_exprs(score=score),
        )
        .filter(f"score >= {literal(float(min_score))}")
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a ``<KIND>`` placeholder, keeping all documents and columns.

    Overlapping spans are merged and take the kind of the first. Texts without spans, including
    null texts, are unchanged.
    """
    preceding_window = "OVER (PARTITION BY doc_id ORDER BY start, kind, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merged_spans = "collect_list(struct(int(start) AS start, resume, kind)) FILTER (WHERE start >= resume)"
    redactions = (
        spans.selectExpr(
            "doc_id",
            "kind",
            "start",
            "end",
            f"int(coalesce(max(end) {preceding_window}, 0)) AS resume",
        )
        .groupBy("doc_id")
        .agg(
            *named_exprs(marks=f"sort_array({merged_spans})", last_end="int(max(end))")
        )
    )
    segment = "concat(substr(text, mark.resume + 1, mark.start - mark.resume), '<', upper(mark.kind), '>')"
    redacted_text = f"concat(array_join(transform(marks, mark -> {segment}), ''), substr(text, last_end + 1))"
    with_redactions = join_low_skew(
        pack_documents(documents), redactions, "doc_id", "left"
    )
    return unpack_documents(
        with_redactions, text=f"if(marks IS NULL, given.text, {redacted_text})"
    )
