"""Operations on vectors and small matrices in array columns, with 0-based indexes and NumPy slicing semantics."""

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    concat,
    format_string,
    get,
    lit,
    raise_error,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from modelyard.functions.columns import ColumnLike, as_column, constant

Shape = tuple[int, int]


def vector_literal(values: Sequence[float] | np.ndarray) -> Column:
    """Create an ``array<double>`` literal."""
    return constant(np.asarray(values, dtype=float).tolist(), "array<double>")


def has_no_missing(vector: ColumnLike) -> Column:
    """Return true if no element is null or NaN, otherwise false or null. Unlike ``forall``, this supports codegen."""
    return ~array_contains(as_column(vector).cast("array<double>"), math.nan)


def all_finite(vector: ColumnLike) -> Column:
    """Return true if the vector is non-empty and all elements are finite, otherwise false or null."""
    return (
        has_no_missing(vector)
        & (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
    )


def argmax(vector: ColumnLike) -> Column:
    """Return the first index of the largest element."""
    return (array_position(vector, array_max(vector)) - 1).cast("int")


def vector_sum(vector: ColumnLike) -> Column:
    """Sum the elements from left to right."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: ColumnLike, right: ColumnLike) -> Column:
    """Compute the Euclidean distance between two vectors."""
    return sqrt(vector_sum(elementwise(left, right, lambda a, b: (a - b) * (a - b))))


def remove_first(items: ColumnLike, value: ColumnLike) -> Column:
    """Remove the first occurrence of ``value`` from an array; ``array_remove`` would remove every occurrence."""
    items = as_column(items)
    position = array_position(items, as_column(value)).cast("int")
    remaining = concat(
        F.slice(items, 1, position - 1), F.slice(items, position + 1, size(items))
    )
    return when(position > 0, remaining).otherwise(items)


def elementwise(
    left: ColumnLike, right: ColumnLike, operation: Callable[[Column, Column], Column]
) -> Column:
    """Combine two vectors element-wise. A length mismatch fails the job instead of padding with nulls."""
    message = format_string(
        "shapes do not fit: %d and %d elements", size(left), size(right)
    )
    mismatch = array_size(left) != array_size(right)
    combined = zip_with(left, right, lambda a, b: operation(a, b))
    return when(mismatch, raise_error(message)).otherwise(combined)


def broadcast_like(value: ColumnLike, vector: ColumnLike) -> Column:
    """Repeat each row's scalar value to the length of ``vector``, for use with ``elementwise``."""
    return array_repeat(as_column(value), size(vector))


def matrix_slice(
    vector: ColumnLike,
    shape: Shape,
    rows: int | slice = slice(None),
    columns: int | slice = slice(None),
    flatten: bool = False,
) -> Column:
    """Interpret a flat vector as a row-major matrix and return ``matrix[rows, columns]``.

    Indexes may be negative and slices may have strides; without ``rows`` or ``columns`` this is a plain reshape. The
    result is a scalar, an array or a nested array, or always a flat array if ``flatten`` is set. A vector whose length
    does not match the shape fails the job.
    """
    vector = as_column(vector)
    positions = np.arange(math.prod(shape)).reshape(shape)[rows, columns]
    if flatten:
        positions = positions.ravel()

    def get_elements(indexes: Column) -> Column:
        return transform(indexes, lambda index: get(vector, index))

    if positions.ndim == 0:
        selected = get(vector, int(positions))
    elif positions.ndim == 1:
        selected = get_elements(constant(positions.tolist(), "array<int>"))
    else:
        selected = transform(
            constant(positions.tolist(), "array<array<int>>"), get_elements
        )
    message = format_string(
        f"shapes do not fit: %d elements are not {shape[0]} x {shape[1]}", size(vector)
    )
    return when(array_size(vector) != math.prod(shape), raise_error(message)).otherwise(
        selected
    )
