"""Decode the single-byte encodings used in spreadsheet exports, such as cp1252. Builders take and return SQL strings.

Of these encodings, Spark supports only Latin-1. It maps every byte to a character, so it can represent bytes of
unknown encoding losslessly, and any other code page can be decoded by translating from it.
"""

from __future__ import annotations

import codecs

from emberline.functions import sql

_LATIN_1 = "".join(map(chr, range(256)))
_ASCII_SIZE = 128


def bytes_as_text(raw: str) -> str:
    """Decode a string's bytes as Latin-1, one character per byte. The input need not be valid UTF-8."""
    return f"decode(binary({raw}), 'ISO-8859-1')"


def text_as_bytes(text: str) -> str:
    """Encode text as Latin-1, reversing `bytes_as_text`."""
    return f"string(encode({text}, 'ISO-8859-1'))"


def decode_bytes(raw: str, code_page: str) -> str:
    """Decode a string's bytes using `code_page`. Undefined bytes map to the code point of the same value."""
    return f"translate({bytes_as_text(raw)}, {sql.text(_LATIN_1[_ASCII_SIZE:])}, {sql.text(_decode_upper_half(code_page))})"


def validate_code_page(code_page: str) -> str:
    """Return the canonical Python codec name. Raise ValueError unless it is a single-byte extension of ASCII."""
    _decode_upper_half(code_page)
    return codecs.lookup(code_page).name


def _decode_upper_half(code_page: str) -> str:
    try:
        decoded = bytes(range(len(_LATIN_1))).decode(code_page, "replace")
    except LookupError as error:
        raise ValueError(f"{code_page!r} is not a known encoding of text") from error
    # Incremental decoders buffer the lead byte of a sequence, so multi-byte encodings yield fewer characters here.
    decoder_cls = codecs.getincrementaldecoder(code_page)
    byte_chars = "".join(
        decoder_cls("replace").decode(bytes([byte])) for byte in range(len(_LATIN_1))
    )
    if (
        len(byte_chars) != len(_LATIN_1)
        or decoded[:_ASCII_SIZE] != _LATIN_1[:_ASCII_SIZE]
    ):
        raise ValueError(
            f"{code_page!r} does not extend ASCII by one byte per character"
        )
    return "".join(
        fallback if char == "�" else char
        for fallback, char in zip(_LATIN_1, byte_chars)
    )[_ASCII_SIZE:]
