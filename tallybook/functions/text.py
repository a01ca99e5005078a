"""String trimming, matching and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. Spark's `trim` leaves tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_filled(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty. Null-safe; supports predicate pushdown."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def contains(text: Column | str, needle: str) -> Column:
    """Test for a literal substring, ignoring case. Accent-sensitive; no Unicode normalization."""
    return F.contains(F.lower(text), F.lower(F.lit(needle)))


def matches(text: Column | str, pattern: str) -> Column:
    """Return true if the entire text matches. Unlike `$`, this rejects a trailing newline."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def join_list(array_col: Column | str, separator: str) -> Column:
    """Join the array elements in order, treating nulls as ''. Return null for a null array."""
    return F.array_join(array_col, separator, null_replacement="")


def concat_sorted(text: str, order_by: Sequence[str], separator: str) -> Column:
    """Concatenate a group's strings, sorted by `order_by`. The group must fit in memory."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*dict.fromkeys([*order_by, text])))
    )
    return F.array_join(sorted_rows[text], separator)


def split_tags(text: Column | str) -> Column:
    """Split on commas into trimmed, non-empty tags, preserving order, case and duplicates."""
    return F.array_remove(
        F.transform(F.split(null_to_empty(text), ","), lambda tag: strip(tag)), ""
    )


def align_left(text: Column | str, width: int) -> Column:
    """Pad to `width` code points with trailing spaces. Longer text is not truncated."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def align_right(text: Column | str, width: int) -> Column:
    """Pad to `width` code points with leading spaces. Longer text is not truncated."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def escape_html(text: Column | str) -> Column:
    """Escape the five HTML special characters as entities."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def fingerprint(*values: Column | str) -> Column:
    """Return a deterministic 32-digit hex hash, for ids that must be stable across retries."""
    return F.substring(F.sha2(F.to_json(F.struct(*values)), 256), 1, 32)
