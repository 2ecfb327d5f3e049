"""Synthetic training examples for the PII detector. All values are randomly generated, not real personal data."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from emberline.llm.pii_rules import (
    extract_digits,
    iban_remainder,
    passes_luhn,
    find_rule_spans,
)
from emberline.llm.spans import (
    PASSAGE_CHARS,
    Segment,
    fill_template,
    insert_snippets,
    generate_synthetic_examples,
    random_string,
)

# Context templates for each PII kind. Kinds that are identifiable by format alone also get a bare {}.
PII_TEMPLATES = {
    "email": ("{}", "email {}", "write to {}", "contact: {}", "correo {}"),
    "ip": ("{}", "login from {}", "IP {}", "client {}"),
    "card": (
        "{}",
        "card {}",
        "paid with Visa {}",
        "credit card number: {}",
        "Karte {}",
        "carte {}",
    ),
    "phone": (
        "{}",
        "call {}",
        "Tel. {}",
        "phone: {}",
        "my mobile is {}",
        "Telefon {}",
        "teléfono {}",
    ),
    "national_id": ("{}", "SSN {}", "social security number {}", "taxpayer id: {}"),
    "iban": ("{}", "IBAN {}", "transfer to account {}", "Konto {}"),
    "birth_date": (
        "born {}",
        "born on {}",
        "date of birth: {}",
        "DOB {}",
        "geboren am {}",
        "née le {}",
        "nacido el {}",
    ),
    "address": ("{}", "lives at {}", "ship to {}", "home: {}"),
}
NEGATIVE_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "order {}",
    "invoice no. {}",
    "ISBN {}",
    "serial {}",
    "tracking number {}",
    "total {}",
    "published {}",
    "updated on {}",
    "ref {}",
    "({})",
    'id = "{}"',
)


def generate_pii_examples(
    docs: DataFrame,
    n_examples: int = 6000,
    seed: int = 42,
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """Generate passages from `docs` with synthetic PII and hard negatives inserted at known offsets.

    Returns `n_examples` examples, each using at most `passage_chars` characters from `docs`.
    """
    return generate_synthetic_examples(
        docs, n_examples, passage_chars, seed, _compose_example
    )


def _compose_example(random: Random, passage: str) -> tuple[None, list[Segment]]:
    return None, insert_snippets(
        random,
        passage,
        find_rule_spans(passage),
        [_generate_snippet(random) for _ in range(random.randint(1, 2))],
    )


def _generate_snippet(random: Random) -> list[Segment]:
    if random.random() < 0.5:
        return fill_template(*_random_negative(random))
    kind = random.choice(list(PII_TEMPLATES))
    template = random.choice(PII_TEMPLATES[kind])
    return fill_template(
        template + random.choice(("", "", ".", ",")),
        Segment(_random_pii_value(random, kind, introduced=template != "{}"), kind),
    )


def _random_digits(random: Random, layout: str) -> str:
    """Replace each # in `layout` with a random digit."""
    return "".join(random.choice(digits) if char == "#" else char for char in layout)


def _random_word(random: Random) -> str:
    return random_string(random, ascii_lowercase, 3, 9)


def _random_date(random: Random) -> str:
    day = random.randint(1, 28)
    month = random.randint(1, 12)
    year = random.randint(1930, 2025)
    return random.choice(
        (
            f"{year}-{month:02}-{day:02}",
            f"{day}.{month}.{year}",
            f"{month:02}/{day:02}/{year}",
        )
    )


def _random_card_layout(random: Random) -> str:
    return random.choice(("", " ", "-", ".")).join(
        [random.choice("3456") + "###", "####", "####", "####"]
    )


def _random_pii_value(random: Random, kind: str, introduced: bool) -> str:
    """Generate a value of `kind`. Ambiguous formats are used only if a context keyword precedes it (`introduced`)."""
    if kind == "email":
        separators = [
            ("@", "."),
            (" [at] ", " [dot] "),
            ("(at)", "."),
            ("[at]", "."),
            (" at ", " dot "),
            (" @ ", "."),
        ]
        at, dot = random.choice(separators + [(" at ", ".")] * introduced)
        local_part = _random_word(random) + random.choice(
            ("", "." + _random_word(random))
        )
        return (
            local_part
            + at
            + _random_word(random)
            + dot
            + random.choice(("com", "org", "de"))
        )
    if kind == "ip":
        hextets = [f"{random.randrange(2**16):x}" for _ in range(6)]
        ipv4 = random.choice((".", "[.]")).join(
            str(random.randrange(256)) for _ in range(4)
        )
        return random.choice(
            (ipv4, "2001:db8:" + ":".join(hextets), "fe80::" + ":".join(hextets[:4]))
        )
    if kind == "card":
        candidates = iter(
            lambda: _random_digits(random, _random_card_layout(random)), None
        )
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "phone":
        layouts = [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ### #######",
            "+1 (###) ###-####",
            "0# ## ## ## ##",
        ]
        return _random_digits(
            random,
            random.choice(
                layouts
                + ["##########", "###-####", "0### ######", "0###/######"] * introduced
            ),
        )
    if kind == "national_id":
        return _random_digits(
            random,
            random.choice(["###-##-####"] + ["#########", "### ## ####"] * introduced),
        )
    if kind == "iban":
        country = random.choice(("DE", "FR", "ES", "NL"))
        account = random_string(random, digits, 14, 23)
        iban = f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
        return random.choice(
            (iban, " ".join(iban[i : i + 4] for i in range(0, len(iban), 4)))
        )
    if kind == "birth_date":
        return _random_date(random)
    street = f"{random.randint(1, 9999)} {_random_word(random).title()}"
    return (
        f"{street} {random.choice(('Street', 'St', 'Road', 'Avenue', 'Lane', 'Drive'))}"
    )


def _random_negative(random: Random) -> tuple[str, Segment]:
    layouts = (
        "978-#-###-#####-#",
        "#,###,###.##",
        "### ### ###",
        "##:##:##",
        "####-####",
        "#.######",
        "## ## ## ##",
        "####-####-##",
    )
    draw = random.random()
    if draw < 0.08:
        return random.choice(
            ("available {}", "hosted {}", "page {}", "look {}")
        ), Segment(f"at {_random_word(random)}.com")
    if draw < 0.14:
        return random.choice(("version {}", "release {}", "build {}")), Segment(
            _random_digits(random, "#.##.#.###")
        )
    value = random.choice(
        [
            _random_date(random),
            _random_digits(random, random.choice(layouts)),
            random_string(random, digits, 6, 12),
            random_string(random, digits, 20, 24),
            random_string(
                random, random.choice(("0123456789abcdef", "0123456789ABCDEF")), 16, 64
            ),
            random_string(random, ascii_uppercase, 2)
            + random_string(random, digits, 10, 20),
            ".".join(str(random.randrange(256, 1000)) for _ in range(4)),
            _random_invalid_card(random),
        ]
    )
    return random.choice(NEGATIVE_TEMPLATES), Segment(value)


def _random_invalid_card(random: Random) -> str:
    valid_card = _random_pii_value(random, "card", introduced=False)
    return valid_card[:-1] + str((int(valid_card[-1]) + random.randint(1, 9)) % 10)
