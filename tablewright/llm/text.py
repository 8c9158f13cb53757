"""Byte-level text helpers shared by the corpus operators.  They work on UTF-8
bytes, where ASCII rules (case, white space) are one table lookup per text."""

from __future__ import annotations

_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lower-cases A-Z.
LOWER = bytes.maketrans(_UPPER, _UPPER.lower())

#: Lower-cases A-Z and blanks every ASCII character that is neither letter nor digit.
ALNUM = bytes(
    b + 32 if b in _UPPER else b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)
)


def lower_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; none for null."""
    return text.translate(LOWER).split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(ALNUM).split() if text else []
