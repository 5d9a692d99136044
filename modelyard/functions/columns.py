"""Shared expression helpers: column arguments, literals and seeded randomness."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

ColumnLike = Column | str

DEFAULT_SEED = 42


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def constant(value: Any, data_type: str) -> Column:
    """Create a nested literal. It is sent to the JVM in one call regardless of size, and the optimizer parses it once."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def seeded_hash(seed: int, *keys: ColumnLike) -> Column:
    """Return a pseudo-random 64-bit integer that depends only on the seed and keys, so retries are deterministic."""
    return xxhash64(lit(seed).cast("bigint"), *keys)


def seeded_uniform(
    seed: int, *keys: ColumnLike, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a deterministic uniform sample from ``[low, high)``."""
    unit_sample = shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)
    return unit_sample * (high - low) + low
