"""Column expressions for the topic table: JSON term lists, labels and label matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitrend.functions.text import trim_whitespace

# A decimal number, optionally signed, with optional fraction and exponent.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_of(terms: Column | str, trailing_comma: bool = False) -> Column:
    """A topic's label: its terms joined by ',' in listed order, repeats kept."""
    label = F.array_join(_col(terms), ",")
    return F.concat(label, F.lit(",")) if trailing_comma else label


def without_trailing_comma(label: Column | str) -> Column:
    """Drop one trailing ',' from a label, if it has one."""
    return F.regexp_replace(_col(label), ",$", "")


def label_key(label: Column | str) -> Column:
    """What a label means whatever its case, order, repeats and spaces; null if it has no terms."""
    parts = F.transform(F.split(_col(label), ","), lambda part: F.lower(trim_whitespace(part)))
    key = F.array_join(F.array_sort(F.array_distinct(F.array_remove(parts, ""))), ",")
    return F.when(key != "", key)


def parse_number_list(text: Column | str) -> Column:
    """Split comma-joined numbers into an array of doubles; bad items become null."""
    items = F.split(_col(text), ",")
    return F.transform(
        items,
        lambda x: F.when(x.rlike(DECIMAL_PATTERN), F.trim(x).try_cast("double")),
    )
