"""Parsing text lines that each hold one decimal number.

A line is trimmed of the control and blank characters U+0000 to U+0020 at both
ends (this removes CR from CRLF files, tabs and padding). What remains is
classified:

* ``ok``: an ASCII decimal literal ``[+-]?(d+(.d*)?|.d+)([eE][+-]?d+)?``; its value
  is the nearest double. A literal beyond the double range is ``non_finite``
  with value +-Infinity; one below it rounds to (signed) zero and stays ``ok``.
* ``non_finite``: exactly ``NaN``, ``Infinity``, ``+Infinity`` or ``-Infinity``.
* ``blank``: nothing left after trimming.
* ``malformed``: anything else (words, comma decimals, thousands separators,
  non-ASCII digits, hex or suffixed literals, ``inf``), with a NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_OK = "ok"
STATUS_BLANK = "blank"
STATUS_NON_FINITE = "non_finite"
STATUS_MALFORMED = "malformed"

# Characters trimmed from both ends of a line: U+0000 to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# An ASCII decimal literal; \z anchors at the very end (``$`` would also match
# before a trailing line separator such as U+2028).
DECIMAL_LITERAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Spellings accepted for non-finite values, case sensitive.
NON_FINITE_WORDS = ("NaN", "Infinity", "+Infinity", "-Infinity")


def trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(TRIM_CHARS))


def classify_line(line: Column) -> tuple[Column, Column]:
    """Return ``(x, status)`` columns for a raw text line."""
    t = trimmed(line)
    is_literal = t.rlike(DECIMAL_LITERAL)
    value = t.try_cast("double")
    status = (
        F.when(F.length(t) == 0, F.lit(STATUS_BLANK))
        .when(is_literal & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), F.lit(STATUS_OK))
        .when(is_literal, F.lit(STATUS_NON_FINITE))
        .when(t.isin(*NON_FINITE_WORDS), F.lit(STATUS_NON_FINITE))
        .otherwise(F.lit(STATUS_MALFORMED))
    )
    x = F.when(is_literal | t.isin(*NON_FINITE_WORDS), value)
    return x, status
