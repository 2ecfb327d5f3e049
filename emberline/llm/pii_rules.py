"""High-precision, linear-time PII detection using fixed regexes and validation checks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from emberline.llm.spans import Span

RULE_KINDS = ("email", "ip", "card", "phone")

MAILBOX_CHARS = frozenset(ascii_letters + digits + "._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every offset in a long run of digits.
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

CARD_DIGITS = range(13, 20)
PHONE_DIGITS = range(9, 16)


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind.

    A match that fails validation is dropped without retrying a shorter one.
    """
    spans = [Span("email", *span) for span in find_email_spans(text, AT_DOMAIN)]
    spans += [
        Span("ip", *match.span())
        for match in IP_ADDRESS.finditer(text)
        if all(map(is_octet, match[0].split(".")))
    ]
    for match in DIGIT_GROUPS.finditer(text):
        if len(number := extract_digits(match[0])) in CARD_DIGITS and passes_luhn(
            number
        ):
            spans.append(Span("card", *match.span()))
    phone_matches = INTERNATIONAL_NUMBER.finditer(text)
    return spans + [
        Span("phone", *match.span())
        for match in phone_matches
        if len(extract_digits(match[0])) in PHONE_DIGITS
    ]


def find_email_spans(
    text: str, domain_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each `domain_pattern` match preceded by a local part, including that local part.

    Scanning back from the rare "@" is much faster than trying every word as a local part.
    """
    prev_end = 0
    for match in domain_pattern.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in MAILBOX_CHARS:
            start -= 1
        if start < match.start():
            yield start, match.end()
            prev_end = match.end()


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in `text`."""
    return NOT_DIGITS.sub("", text)


def is_octet(number: str) -> bool:
    """Return whether a digit string of any length has a value of at most 255."""
    return (
        len(significant_digits := number.lstrip("0")) <= 3
        and int(significant_digits or 0) <= 255
    )


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN (letters and digits only), which is 1 if its check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]) or 0) % 97
