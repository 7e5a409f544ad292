"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8, each maximal invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def descending_text(text: Column) -> Column:
    """A sort key that orders text by code point, largest first.

    UTF-8 bytes order text by code point. Hex-encoding the bytes and mapping
    each hex digit d to 15 - d reverses the order of any two strings that
    differ at some byte; the closing 'Z', above every hex digit, puts a longer
    string before its own prefix. Null stays null.
    """
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("Z"))


def text_of_descending(key: Column) -> Column:
    """The text that descending_text() made a sort key of."""
    return F.unhex(F.translate(F.rtrim(key, F.lit("Z")), "FEDCBA9876543210", "0123456789ABCDEF")).cast("string")
