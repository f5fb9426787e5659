"""Small text helpers shared by the corpus operations."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters and digits and every byte of a non-ASCII character belong to words.
_WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b) in string.ascii_lowercase + string.digits else (b | 0x20 if 0x41 <= b <= 0x5A else 0x20)
    for b in range(256)
)


def word_bytes(text: str | None) -> list[bytes]:
    """Lower-case ASCII letters, then take runs of letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that a word's other characters never change length or form."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    The optimizer may copy a column's expression to every place that uses it, also into the
    function that runs for each element of an array. A value bound here is never copied.
    """
    return F.transform(F.array(value), body)[0]
