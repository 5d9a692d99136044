"""A rule-based classifier, used as the baseline for trained models."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_matching_rule(rules: Sequence[tuple[Column, int]], default: int) -> Column:
    """Return the class of the first matching rule, or ``default`` if none matches. Null conditions do not match."""
    return coalesce(
        *[when(condition, label) for condition, label in rules], lit(default)
    )
