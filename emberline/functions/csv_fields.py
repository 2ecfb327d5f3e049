"""Split CSV lines with any number of fields, and parse fields as numbers.

Spark's casts are too permissive for data files (they accept "NaN", "1d" and "0x1p3"), so fields are
validated against a numeric pattern first. All builders take and return SQL strings.
"""

from __future__ import annotations

from emberline.functions import sql

_NUMBER = (
    r"^[ \t]*+[+-]?+([0-9]++[.]?+[0-9]*+|[.][0-9]++)([eE][+-]?+[0-9]++)?+[ \t]*+\z"
)
_INTEGER = r"^[ \t]*+[+-]?+[0-9]++[ \t]*+\z"

# Possessive quantifiers keep the regex engine from recursing on long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"
_ONLY_QUOTED_FIELD = rf"^{_QUOTED_FIELD}\z"
_UNCLOSED_QUOTE = (
    rf'^(?:(?:{_QUOTED_FIELD}[^,]*+|(?!")[^,]*+),)*+"[^"]*+(?:""[^"]*+)*+\z'
)


def is_blank(value: str) -> str:
    """Check whether a line or field is empty or contains only spaces and tabs."""
    return f"(btrim({value}, {sql.text(' ' + chr(9))}) = '')"


def split_line(line: str) -> str:
    """Split a CSV line into an array of unquoted field values."""
    raw_fields = f"regexp_extract_all({line} || ',', {sql.text(_FIELD_AND_COMMA)})"
    is_quoted = (
        f"startswith(field, '\"') AND field RLIKE {sql.text(_ONLY_QUOTED_FIELD)}"
    )
    unquoted = "replace(substr(field, 2, length(field) - 2), '\"\"', '\"')"
    return (
        f"IF(contains({line}, '\"'), transform({raw_fields}, field -> IF({is_quoted}, {unquoted}, field)), "
        f"split({line}, ','))"
    )


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"(contains({line}, '\"') AND ({line}) RLIKE {sql.text(_UNCLOSED_QUOTE)})"


def quote(value: str) -> str:
    """Format a value as a CSV field, quoting it only if needed. Null becomes an empty field."""
    needs_quotes = f"{value} RLIKE " + sql.text(r'[",\r\n]')
    return f"IF({needs_quotes}, '\"' || replace({value}, '\"', '\"\"') || '\"', coalesce({value}, ''))"


def join_fields(values: str) -> str:
    """Serialize an array of strings as a CSV line."""
    return f"array_join(transform({values}, field -> {quote('field')}), ',')"


def number(field: str) -> str:
    """Parse a field as a double. Overflow yields infinity, and non-numeric input yields null."""
    return f"IF({field} RLIKE {sql.text(_NUMBER)}, try_cast({field} AS double), NULL)"


def parse_bigint(field: str) -> str:
    """Parse a field as a bigint. Invalid input, such as 12.0, yields null."""
    return f"IF({field} RLIKE {sql.text(_INTEGER)}, try_cast({field} AS bigint), NULL)"
