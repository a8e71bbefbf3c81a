"""Text expressions: Unicode white-space stripping and word tokenizing.

Both run in the JVM as ordinary column expressions, inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters removed at both ends by Python's ``str.strip()``: the Unicode
#: White_Space characters plus the four separators U+001C..U+001F.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

#: A token is a maximal run of Unicode letters, Unicode numbers or '_'.
#: (Spark's ``\w`` is ASCII-only, so the classes are spelled out.)
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; inner white space is kept."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def tokenize(c: Column | str) -> Column:
    """Lower-case a text and return its word tokens, order and repeats kept.

    NULL or '' gives an empty array.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)
