"""Text helpers: null tokens, Unicode-aware stripping, title case and digit filtering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 text values that mean "missing" in the raw exports (the default missing-value
# markers of the spreadsheet/CSV tools that produce them). Matching is exact.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Characters removed by "strip": Unicode white space (the White_Space property: space, tab,
# line breaks, no-break spaces, ...) plus the four ASCII information separators 0x1C-0x1F,
# which common string libraries also treat as white space. Written so that both Java
# regular expressions (Spark) and RE2 (DuckDB) accept it.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as one string, for ``btrim``: trimming a character set runs without
# a regular expression and is several times faster than the pattern form.
WHITESPACE_CHARS = "".join(chr(code) for code in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))
# The six ASCII white-space characters (the ``\s`` class of Java regular expressions).
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
EDGE_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
ONLY_WHITESPACE = rf"^{WHITESPACE_CLASS}+$"
LETTER_RUNS = r"\p{L}+|\P{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str) -> Column:
    """True when the value is exactly one of the null tokens (the empty string included)."""
    return _col(c).isin(NULL_TOKENS)


def null_if_token(c: Column | str) -> Column:
    """The value, or null when it is a null token."""
    c = _col(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """A non-empty value made only of white space."""
    c = _col(c)
    return (c != "") & (strip(c) == "")


def is_padded(c: Column | str) -> Column:
    """A value with leading or trailing white space that is not blank."""
    c = _col(c)
    stripped = strip(c)
    return (stripped != c) & (stripped != "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``initcap`` only splits words on spaces, so ``états-unis`` would stay ``États-unis``;
    splitting into letter and non-letter runs first gives ``États-Unis``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(LETTER_RUNS), 0)
    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, F.initcap), ""))


def digits_only(c: Column | str) -> Column:
    """The decimal digits of the value, in order."""
    return F.regexp_replace(_col(c), r"\P{Nd}", "")
