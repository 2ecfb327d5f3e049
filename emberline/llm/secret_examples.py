"""Synthetic training examples for the secret tagger. All values are randomly generated, not real credentials."""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame

from emberline.llm.secret_scan import (
    ACCESS_KEY,
    ASSIGNMENT,
    MIN_ASSIGNED_CHARS,
    MODEL_KIND,
)
from emberline.llm.spans import (
    PASSAGE_CHARS,
    Segment,
    Span,
    fill_template,
    insert_snippets,
    generate_synthetic_examples,
    random_string,
)

HEX = "0123456789abcdef"
BASE62 = ascii_letters + digits
BASE64, MARKS = BASE62 + "+/", "!#$%&*@^"

# Prefixes of publicly documented token formats.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "rk_live_",
    "xoxb-",
    "xoxp-",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)

# Common variable names for secrets, and for non-secret values with similar formats.
SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "access_token",
    "api_key",
    "apikey",
    "api-key",
    "private_key",
    "secret_key",
    "access_key",
    "db_password",
    "auth",
    "credentials",
)
NON_SECRET_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "revision",
    "uuid",
    "request_id",
    "trace_id",
    "build",
    "version",
    "host",
    "user",
    "name",
    "port",
    "path",
    "image",
    "region",
    "timeout",
)
PLACEHOLDERS = (
    "${PASSWORD}",
    "<your-token>",
    "changeme",
    "None",
    "null",
    "true",
    "os.environ",
    "xxxxxxxx",
    "required",
)

ASSIGNMENT_TEMPLATES = (
    "NAME={}",
    "NAME = {}",
    "NAME: {}",
    'NAME = "{}"',
    "NAME='{}'",
    '"NAME": "{}",',
    "--NAME {}",
    "export NAME={}",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "my password is {}",
    "the password is {}.",
    "the key is {}",
    "use the token {} to log in",
    "with password {}",
    "postgres://admin:{}@db.example.com/main",
    "https://deploy:{}@git.example.org/app.git",
    "https://api.example.com/v1/items?key={}&page=2",
)
NEGATIVE_TEMPLATES = (
    "commit {}",
    "see {}",
    "checksum {}",
    "id {}",
    "fixed in {}.",
    "https://example.com/files/{}",
    "({})",
    "{}",
)
NEGATIVE_SENTENCES = (
    "the password is required",
    "my password is too short",
    "reset your password and try again",
    "the key is under the mat",
    "a secret of success",
    "each token is a word",
    "Password: see the manual",
    "the token expires after 3600 seconds",
)
# Hard negatives: random-looking public resource ids, and identifiers mentioned in code or prose.
PUBLIC_URL_TEMPLATES = (
    "https://video.example.com/watch?v={}",
    "https://example.org/item?id={}&page=2",
    "https://short.example/{}",
    "video {}",
    "the video id is {}",
    "playlist {}",
    "ticket {}",
)
IDENTIFIER_TEMPLATES = (
    "{}",
    "{}",
    "the {} class",
    "new {}()",
    "import {}",
    "extends {}",
    "x = {}(y)",
    "{}.java",
)
FILE_NAMES = (
    ".env",
    "settings.py",
    "config.yaml",
    "config.json",
    "deploy.sh",
    "app.ini",
    None,
    None,
)


def generate_secret_examples(
    docs: DataFrame,
    n_examples: int = 4000,
    seed: int = 42,
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """Generate passages from `docs` and small config files with synthetic secrets and hard negatives at known offsets.

    Returns `n_examples` examples, each using at most `passage_chars` characters from `docs`.
    """
    return generate_synthetic_examples(
        docs, n_examples, passage_chars, seed, _compose_example
    )


def _compose_example(random: Random, passage: str) -> tuple[str | None, list[Segment]]:
    if random.random() < 0.2:
        lines = [
            _random_assignment(random, random.random() < 0.4)
            for _ in range(random.randint(2, 6))
        ]
        return random.choice(FILE_NAMES), [
            segment for line in lines for segment in (*line, Segment("\n"))
        ]
    assignments = (
        match
        for match in ASSIGNMENT.finditer(passage)
        if len(match[2]) >= MIN_ASSIGNED_CHARS
    )
    rule_spans = [Span(MODEL_KIND, *match.span(2)) for match in assignments]
    rule_spans += [
        Span(MODEL_KIND, *match.span()) for match in ACCESS_KEY.finditer(passage)
    ]
    return None, insert_snippets(
        random,
        passage,
        rule_spans,
        [_generate_snippet(random) for _ in range(random.randint(0, 3))],
    )


def _generate_snippet(random: Random) -> list[Segment]:
    draw = random.random()
    if draw < 0.3:
        return _random_assignment(random, random.random() < 0.6)
    if draw < 0.5:
        return fill_template(
            random.choice(SECRET_TEMPLATES), Segment(_random_secret(random), MODEL_KIND)
        )
    if draw < 0.63:
        return [Segment(_random_known_format_secret(random), MODEL_KIND)]
    if draw < 0.68:
        pem_label = random.choice(("", "RSA ", "EC ", "OPENSSH ")) + "PRIVATE KEY"
        lines = [random_string(random, BASE64, 64) for _ in range(random.randint(1, 4))]
        lines.append(random_string(random, BASE64, 16, 60))
        return fill_template(
            f"-----BEGIN {pem_label}-----\n{{}}\n-----END {pem_label}-----",
            Segment("\n".join(lines), MODEL_KIND),
        )
    if draw < 0.73:
        return [Segment(random.choice(NEGATIVE_SENTENCES))]
    if draw < 0.83:
        return fill_template(
            random.choice(IDENTIFIER_TEMPLATES), Segment(_random_identifier(random))
        )
    if draw < 0.88:
        return fill_template(
            random.choice(PUBLIC_URL_TEMPLATES),
            Segment(random_string(random, BASE62 + "-_", 7, 14)),
        )
    return fill_template(
        random.choice(NEGATIVE_TEMPLATES), Segment(_random_negative(random))
    )


def _random_assignment(random: Random, is_secret: bool) -> list[Segment]:
    if is_secret:
        name = random.choice(SECRET_NAMES)
        value = Segment(_random_secret(random), MODEL_KIND)
    elif random.random() < 0.25:
        name = random.choice(SECRET_NAMES)
        value = Segment(random.choice(PLACEHOLDERS))
    else:
        name = random.choice(NON_SECRET_NAMES)
        value = Segment(_random_negative(random))
    return fill_template(
        random.choice(ASSIGNMENT_TEMPLATES).replace(
            "NAME", name.upper() if random.random() < 0.3 else name
        ),
        value,
    )


def _random_secret(random: Random) -> str:
    word, symbol = random_string(random, ascii_lowercase, 4, 9), random.choice(
        ("", "!", "#", "$", "_")
    )
    return random.choice(
        [
            _random_known_format_secret(random),
            random_string(random, HEX, random.choice((16, 32, 40, 64))),
            random_string(random, BASE62, 10, 48),
            random_string(random, BASE64, 20, 64),
            word + random_string(random, digits, 1, 4),
            word.title()
            + symbol
            + random_string(random, BASE62, 2, 5)
            + random.choice(digits),
            "".join(
                random_string(random, BASE62, 2, 5) + random.choice(MARKS)
                for _ in range(random.randint(2, 4))
            )
            + random_string(random, BASE62, 1, 4),
        ]
    )


def _random_known_format_secret(random: Random) -> str:
    jwt = ".".join(
        prefix + random_string(random, BASE62, 20, 60) for prefix in ("eyJ", "eyJ", "")
    )
    aws_access_key = random.choice(("AKIA", "ASIA")) + random_string(
        random, ascii_uppercase + digits, 16
    )
    api_token = random.choice(TOKEN_PREFIXES) + random_string(random, BASE62, 20, 48)
    return random.choices([jwt, aws_access_key, api_token], [1, 1, 5])[0]


def _random_negative(random: Random) -> str:
    random_word = lambda: random_string(random, ascii_lowercase, 3, 10)
    return random.choice(
        [
            random_string(random, HEX, random.choice((7, 12, 32, 40, 64))),
            "-".join(random_string(random, HEX, length) for length in (8, 4, 4, 4, 12)),
            random_string(random, digits, 1, 19),
            ".".join(str(random.randrange(256)) for _ in range(random.randint(2, 4))),
            f"{random_word()}.{random.randrange(100)}@{random_word()}{random.randrange(10)}.example.com",
            "/".join(random_word() for _ in range(random.randint(2, 4))),
            random_word()
            + "".join(random_word().title() for _ in range(random.randint(1, 4))),
            random_word() + random_word() + random_word(),
            _random_identifier(random),
            random_word(),
        ]
    )


def _random_identifier(random: Random) -> str:
    """Generate a code identifier from random words, optionally mixed with numbers, versions and abbreviations."""
    parts = [
        random_string(random, ascii_lowercase, 3, 10).title()
        for _ in range(random.randint(2, 4))
    ]
    for _ in range(random.randint(0, 2)):
        number = random_string(random, digits, 1, 3)
        extra_part = random.choice(
            [
                number,
                number,
                f"v{number[0]}",
                random_string(random, ascii_uppercase, 1, 4) + number,
            ]
        )
        parts.insert(random.randint(1, len(parts)), extra_part)
    camel_case = "".join(parts)
    snake_case = "_".join(parts)
    return random.choice(
        [
            camel_case,
            camel_case,
            camel_case[0].lower() + camel_case[1:],
            snake_case.lower(),
            snake_case.upper(),
        ]
    )
