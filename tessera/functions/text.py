"""Column expressions for white space, splitting and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.split() treat as white space (str.isspace):
# TAB, LF, VT, FF, CR, the four C0 information separators, space, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, EN QUAD .. HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regular-expression character class.
WHITE_SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A word is a maximal run of Unicode letters and digits; everything else separates words.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's ``str.strip()``)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE_CHARS))


def lstrip_ws(col: Column | str) -> Column:
    """Remove leading Unicode white space only."""
    return F.ltrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE_CHARS))


def starts_with_ws(col: Column) -> Column:
    return F.substring(col, 1, 1).rlike(f"^{WHITE_SPACE_CLASS}$")


def ends_with_ws(col: Column) -> Column:
    return col.rlike(f"{WHITE_SPACE_CLASS}$")


def split_ws(stripped: Column) -> Column:
    """Split an already stripped string on runs of white space; empty input gives ``[]``."""
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, f"{WHITE_SPACE_CLASS}+")
    )


def split_keep_empty(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator, keeping empty fields (``'a,,b'`` → 3 items)."""
    return F.split(col, "\\" + sep if sep in r"\^$.|?*+()[]{}" else sep, -1)


def word_tokens(text: Column) -> Column:
    """The words of a text: lower-case it, then take maximal runs of letters and digits.

    Accents are kept and full-width letters stay distinct from ASCII; hyphens, apostrophes,
    underscores and combining marks separate words. NULL text gives no words.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )
