"""Single-byte Central European charsets as column expressions.

Spark's built-in ``decode`` knows ISO-8859-1, where byte ``b`` becomes the
character ``U+00b``. Any other single-byte charset is that decoding followed
by a ``translate`` of the high half. The character tables come from Python's
codec registry, so they are the standard ones and are not typed in here.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate charsets of the feed: Spark name -> Python codec name.
CHARSETS = {
    "ISO-8859-1": "latin_1",
    "ISO-8859-2": "iso8859_2",
    "windows-1250": "cp1250",
}


@lru_cache(maxsize=None)
def high_half(charset: str) -> tuple[str | None, ...]:
    """Characters of bytes 0x80..0xFF in ``charset``; None where undefined."""
    codec = CHARSETS.get(charset, charset)
    chars: list[str | None] = []
    for value in range(0x80, 0x100):
        try:
            chars.append(bytes([value]).decode(codec))
        except UnicodeDecodeError:
            chars.append(None)
    return tuple(chars)


@lru_cache(maxsize=None)
def _translation(charset: str) -> tuple[str, str]:
    source, target = [], []
    for offset, char in enumerate(high_half(charset)):
        latin1 = chr(0x80 + offset)
        if char is not None and char != latin1:
            source.append(latin1)
            target.append(char)
    return "".join(source), "".join(target)


def decode_text(latin1: Column, charset: str = "ISO-8859-2") -> Column:
    """Re-read text that was decoded as ISO-8859-1 in another single-byte charset."""
    source, target = _translation(charset)
    if not source:
        return latin1
    return F.translate(latin1, source, target)


def decode_single_byte(raw: Column, charset: str = "ISO-8859-2") -> Column:
    """Decode binary ``raw`` in a single-byte charset; one character per byte."""
    return decode_text(F.decode(raw, "ISO-8859-1"), charset)


def encode_single_byte(text: Column, charset: str = "ISO-8859-2") -> Column:
    """Inverse of :func:`decode_single_byte` for text the charset can hold."""
    source, target = _translation(charset)
    latin1 = F.translate(text, target, source) if source else text
    return F.encode(latin1, "ISO-8859-1")
