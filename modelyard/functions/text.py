"""Text cleaning: Unicode-aware trimming and splitting, category normalisation, number parsing and timestamp formats."""

from collections.abc import Mapping
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    create_map,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    rpad,
    split_part,
    translate,
    try_element_at,
    when,
)

from modelyard.functions.columns import ColumnLike, as_column

# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def split_words(text: ColumnLike) -> Column:
    """Split on runs of Unicode whitespace, omitting empty strings."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def remove_parentheticals(text: ColumnLike) -> Column:
    """Remove single-line parenthesised text and its surrounding whitespace."""
    return regexp_replace(
        text, r"\p{IsWhite_Space}*+\([^)\n]*+\)\p{IsWhite_Space}*+", ""
    )


def title_case(text: ColumnLike) -> Column:
    """Capitalise every letter not preceded by a cased letter; ``initcap`` only capitalises after a space."""

    def convert(texts: pd.Series) -> pd.Series:
        return texts.map(str.title, na_action="ignore")

    return pandas_udf(convert, "string")(text)


def normalize_category(text: ColumnLike) -> Column:
    """Strip and lowercase the text, then convert empty strings and ``nan`` to null."""
    return nullif(nullif(lower(strip(text)), lit("nan")), lit(""))


def parse_number(text: ColumnLike) -> Column:
    """Parse a plain decimal number, or return null. A direct cast would also accept ``1d`` and ``nan``."""
    stripped = strip(text)
    return when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))


def parse_binary_label(text: ColumnLike) -> Column:
    """Parse numeric text as a 0 or 1 label, returning null for any other value."""
    text = as_column(text)
    parsed = recode(parse_number(text) + 0.0, {0.0: 0, 1.0: 1})
    return when(text == "0", 0).when(text == "1", 1).otherwise(parsed)


def recode(value: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small mapping; unmapped values become null."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*entries), as_column(value))


def format_compact_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp like ``20240131_235901_000042``. ``date_format`` would shift naive timestamps in a DST gap."""
    text = as_column(timestamp).cast("string")
    seconds, fraction = (split_part(text, lit("."), lit(part)) for part in (1, 2))
    return concat(translate(seconds, " -:", "_"), lit("_"), rpad(fraction, 6, "0"))
