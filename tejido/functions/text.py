"""String cleaning expressions for fixed-width fields and file names.

Every function returns a Spark ``Column`` built from built-in expressions, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.columns import as_col

# Whitespace that a fixed-width reader trims before it looks at a value:
# space, tab, carriage return and line feed.
READER_WHITESPACE = " \t\r\n"

# Every character that is whitespace in Latin-1: 09-0D, 1C-1F, 20, 85 and A0.
LATIN1_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# The not-available tokens a CSV/fixed-width reader turns into null by
# default, compared exactly and case-sensitively after the reader trim.
DEFAULT_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_chars(c: Column | str, chars: str) -> Column:
    """Remove every character of ``chars`` from both ends of ``c``."""
    return F.btrim(as_col(c), F.lit(chars))


def reader_trim(c: Column | str) -> Column:
    """Strip space, tab, CR and LF at both ends, as a fixed-width reader does."""
    return trim_chars(c, READER_WHITESPACE)


def strip_latin1(c: Column | str) -> Column:
    """Strip all Latin-1 whitespace at both ends; inner whitespace stays."""
    return trim_chars(c, LATIN1_WHITESPACE)


def null_if_token(c: Column | str, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> Column:
    """Null when ``c`` equals one of ``tokens`` exactly; otherwise ``c`` unchanged."""
    c = as_col(c)
    return F.when(~c.isin(list(tokens)), c)


def safe_key_name(c: Column | str) -> Column:
    """File-safe key: every character that is not a Unicode letter, a Unicode
    decimal digit, ``_`` or ``-`` becomes one ``_``. The length is unchanged."""
    return F.regexp_replace(as_col(c), r"[^\p{L}\p{Nd}_\-]", "_")


def drop_final_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    c = as_col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def latin1_text(raw: Column | str) -> Column:
    """Decode bytes so that each byte is exactly one character (ISO-8859-1)."""
    return F.decode(as_col(raw), "ISO-8859-1")
