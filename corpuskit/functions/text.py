"""Column expressions over text: cleaning, white space, words and tokens.

Character classes follow Python's Unicode rules rather than Java's ASCII
defaults, so the results do not depend on the engine that evaluates them.
All of these are built-in Spark expressions and stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: Unicode letters, digits and the underscore.
WORD = r"[\p{L}\p{N}_]"

# White space: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028-2029, U+202F, U+205F and U+3000 (Python's str.isspace set).
WS = r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# One maximal run of characters that are not white space.
NON_WS_RUN = r"[^\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

# A word split by a hyphen at a line break: word char, '-', white space, LF, white space, word char.
HYPHEN_BREAK = "(" + WORD + ")-" + WS + r"*\n" + WS + "*(" + WORD + ")"

# Search tokens: maximal runs of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_chunk_text(col: Column | str) -> Column:
    """Rejoin words hyphenated across a line break, collapse white space, trim.

    The rejoin is a single left-to-right pass whose matches do not overlap, so
    ``a-\\nb-\\nc`` becomes ``ab- c``. Null input gives null.
    """
    joined = F.regexp_replace(_c(col), HYPHEN_BREAK, "$1$2")
    return F.trim(F.regexp_replace(joined, WS + "+", " "))


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(_c(col), "^" + WS + "+|" + WS + "+$", "")


def count_words(col: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters ('' has 0)."""
    return F.regexp_count(_c(col), F.lit(NON_WS_RUN)).cast("int")


def count_hashtags(col: Column | str) -> Column:
    """Number of '#' characters immediately followed by a word character."""
    return F.regexp_count(_c(col), F.lit("#" + WORD)).cast("int")


def has_paper_id(col: Column | str) -> Column:
    """Whether the text holds an id of the form 4 digits, '.', 4 to 7 digits."""
    return _c(col).rlike(r"[0-9]{4}\.[0-9]{4,7}")


def tokens(col: Column | str) -> Column:
    """Lower-cased search tokens of a text, in order; null text gives []."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(TOKEN), 0), F.array().cast("array<string>"))


def paper_id_from_path(col: Column | str) -> Column:
    """Paper id of a document path: drop every '.pdf' (case-sensitive), keep the last '/' segment."""
    return F.substring_index(F.replace(_c(col), F.lit(".pdf"), F.lit("")), "/", -1)


def file_name(col: Column | str) -> Column:
    """Last '/' segment of a path."""
    return F.substring_index(_c(col), "/", -1)
