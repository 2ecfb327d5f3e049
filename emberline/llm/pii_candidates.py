"""High-recall regexes that generate PII candidates, and the features used to classify them."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

from emberline.llm.pii_rules import (
    RULE_KINDS,
    extract_digits,
    iban_remainder,
    is_octet,
    find_email_spans,
    passes_luhn,
)
from emberline.llm.spans import Span

KINDS = (*RULE_KINDS, "national_id", "iban", "birth_date", "address")

# All quantifiers are bounded to avoid catastrophic backtracking. Matches from different patterns may overlap.
OBFUSCATED_DOMAIN = re.compile(
    r"(?: ?[\[(]at[\])] ?| at | ?@ ?)[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}){1,4}"
)
CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.ASCII))
    for kind, pattern in [
        ("ip", r"\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}"),
        ("ip", r"\b[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
        ("card", r"\d(?:[ .-]?\d){11,18}"),
        ("card", r"\d{4}(?:[ .-]?\d{4}){3}"),
        ("phone", r"[+(\d](?:[ ()./-]{0,2}\d){6,15}"),
        ("phone", r"[(\d]\d{2,3}\)?[ .-]?\d{3}[ .-]?\d{4}"),
        ("national_id", r"\d{3}[ -]?\d{2}[ -]?\d{4}"),
        ("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"),
        ("birth_date", r"\d{1,4}[./-]\d{1,2}[./-]\d{2,4}"),
        (
            "address",
            r"\d{1,5} (?:[A-Z][a-z]{1,20} ){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Way|Place)\b",
        ),
    ]
]

# Keywords that indicate the kind of value that follows, in English, German, French and Spanish.
# The last group indicates non-PII values.
CONTEXT_KEYWORDS = [
    frozenset(words.split())
    for words in (
        "email mail write contact reach correo courriel",
        "ip address login client from host server",
        "card visa mastercard amex credit paid karte carte tarjeta",
        "phone tel call mobile cell fax text telefon téléphone teléfono",
        "ssn social security taxpayer tax",
        "iban account transfer konto compte cuenta",
        "born birth birthday dob geboren né née nacido nacida",
        "lives live living home resides ship deliver",
        "order invoice isbn version release build serial tracking price total published updated "
        "ref page available hosted",
    )
]
CONTEXT_CHARS = 40

_GROUP = re.compile(r"[0-9]+")
_WORD = re.compile(r"[^\W\d]+")
_DIGIT = re.compile(r"[0-9]")
_FORMAT_CHARS = " -./(+:@["


def find_candidates(text: str) -> list[Span]:
    """Return the distinct candidate spans in `text`, sorted."""
    candidates = {
        Span("email", *span, by_rule=False)
        for span in find_email_spans(text, OBFUSCATED_DOMAIN)
    }
    if _DIGIT.search(text):
        candidates |= {
            Span(kind, *match.span(), by_rule=False)
            for kind, pattern in CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    return sorted(candidates)


def build_feature_matrix(candidates: Iterable[tuple[str, Span]]) -> np.ndarray:
    """Return one feature row per (text, span) candidate, with values from 0 to 63."""
    rows = [
        _extract_format_features(text[span.start : span.end], span.kind)
        + _extract_context_features(text, span)
        for text, span in candidates
    ]
    n_features = len(
        _extract_format_features("", KINDS[0])
        + _extract_context_features("", Span(KINDS[0], 0, 0))
    )
    return np.minimum(np.array(rows, np.int64).reshape(-1, n_features), 63).astype(
        np.uint8
    )


def _extract_format_features(value: str, kind: str) -> list[int]:
    digits = extract_digits(value)
    digit_groups = _GROUP.findall(value)
    group_lengths = [len(group) for group in digit_groups] or [0]
    return [
        *(kind == known_kind for known_kind in KINDS),
        len(value),
        len(digits),
        sum(map(str.isalpha, value)),
        len(digit_groups),
        group_lengths[0],
        group_lengths[-1],
        max(group_lengths),
        int(digits[:1] or 0),
        *(value.count(char) for char in _FORMAT_CHARS),
        value.count("dot"),
        value.count(" at "),
        passes_luhn(digits),
        all(map(is_octet, digit_groups)),
        kind == "iban" and iban_remainder(value.replace(" ", "")) == 1,
        any(len(group) == 4 and group[:2] in ("19", "20") for group in digit_groups),
    ]


def _extract_context_features(text: str, span: Span) -> list[int]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    preceding_words = _WORD.findall(before.lower())[::-1]
    following_words = _WORD.findall(after.lower())[:2]
    keyword_distance = lambda keywords: next(
        (i for i, word in enumerate(preceding_words) if word in keywords), 63
    )
    return [
        before[-1:].isalnum(),
        after[:1].isalnum(),
        before[-2:-1].isdigit() and not before[-1:].isspace(),
        after[1:2].isdigit() and not after[:1].isspace(),
        before[-2:-1].isdigit(),
        after[1:2].isdigit(),
        before[-1:] in ("(", "+"),
        *map(keyword_distance, CONTEXT_KEYWORDS),
        any(
            word in keywords
            for keywords in CONTEXT_KEYWORDS[:-1]
            for word in following_words
        ),
    ]
