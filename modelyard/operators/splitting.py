"""Random splits and folds with exact sizes, independent of the input's row order and partitioning.

Rows are ordered by a seeded hash of their id. Instead of sorting the table, a few scans of the cached ids find
each class's boundary rows between consecutive splits. Rows are then assigned by comparison with those cut points,
so they are never shuffled and a recomputed partition gives the same result. For more than
``MAX_CLASSES`` classes, see ``quotas``.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    shiftright,
    struct,
    when,
)

from modelyard.functions.columns import (
    DEFAULT_SEED,
    ColumnLike,
    as_column,
    constant,
    seeded_hash,
)
from modelyard.sources.small import collect_at_most, create_local_dataframe

HASH_BITS = 64
BITS_PER_SCAN = 8
MAX_CLASSES = 2_000
# Hash buckets are refined until those containing a cut point hold at most this many rows in total.
MAX_CANDIDATE_ROWS = 100_000

ClassSizes = Mapping[Any, int]
Quotas = Mapping[Any, Sequence[int]]


@dataclass(frozen=True)
class Split:
    """A split assignment: ``column`` maps each row to one of ``parts``; ``quotas`` holds the row counts per class."""

    column: Column
    parts: Sequence[str | int]
    quotas: Quotas

    @property
    def classes(self) -> list[Any]:
        """The class labels in ascending order."""
        return list(self.quotas)

    def size(self, split_name: str | int | None = None) -> int:
        """Return the row count of one split, or the total if none is given."""
        return sum(
            sum(quota) if split_name is None else quota[self.parts.index(split_name)]
            for quota in self.quotas.values()
        )

    def require_training_rows(self) -> "Split":
        """Return ``self``, or raise ``ValueError`` if the training split is empty."""
        if not self.size("train"):
            raise ValueError(f"there are no rows to fit: only {self.size()} are usable")
        return self

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the size of each split, with each class's row count and share of it."""
        split_sizes = {split_name: self.size(split_name) for split_name in self.parts}
        rows = [
            (
                str(split_name),
                split_sizes[split_name],
                str(label),
                count,
                count / split_sizes[split_name] if count else 0.0,
            )
            for label, quota in self.quotas.items()
            for split_name, count in zip(self.parts, quota)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "split string, split_size bigint, class_name string, n_rows bigint, share double",
        )


class _CutPoint(NamedTuple):
    """A split boundary at 0-based ``rank`` among the ``size`` rows of a class whose hash starts with ``prefix``."""

    class_number: int
    prefix: int
    rank: int
    size: int


def _refine_cut_point(
    cut: _CutPoint, bucket_counts: Mapping[tuple[int, int], int]
) -> _CutPoint:
    rank = cut.rank
    for prefix in range(cut.prefix << BITS_PER_SCAN, (cut.prefix + 1) << BITS_PER_SCAN):
        size = bucket_counts.get((cut.class_number, prefix), 0)
        if rank < size:
            return _CutPoint(cut.class_number, prefix, rank, size)
        rank -= size
    raise RuntimeError("the table changed while it was being split")


def _hash_prefix(bits: int) -> Column:
    """Return the leading bits of the ``draw`` hash, with the sign flipped so that prefixes sort like signed values."""
    return shiftright("draw", HASH_BITS - bits) + 2 ** (bits - 1)


def _find_rows_at_cuts(
    keys: DataFrame, cuts: list[_CutPoint], max_rows: int
) -> list[tuple[int, Any]]:
    """Return the ``(draw, id)`` at each cut point. The input prefixes must be ``BITS_PER_SCAN`` bits long."""

    def filter_to_cut_buckets(bits: int) -> DataFrame:
        buckets = create_local_dataframe(
            keys.sparkSession,
            {cut[:2] for cut in cuts},
            "class_number bigint, prefix bigint",
        )
        return keys.withColumn("prefix", _hash_prefix(bits)).join(
            broadcast(buckets), buckets.columns, "left_semi"
        )

    bits = BITS_PER_SCAN
    while sum(cut.size for cut in cuts) > max(max_rows, 2 * len(cuts)):
        if bits + BITS_PER_SCAN >= HASH_BITS:
            raise ValueError("the ids of a table that is split must be unique")
        sub_buckets = (
            filter_to_cut_buckets(bits)
            .groupBy("class_number", _hash_prefix(bits + BITS_PER_SCAN))
            .count()
        )
        bucket_counts = {
            (class_number, prefix): count
            for class_number, prefix, count in sub_buckets.collect()
        }
        cuts, bits = [
            _refine_cut_point(cut, bucket_counts) for cut in cuts
        ], bits + BITS_PER_SCAN

    rows_by_bucket = defaultdict(list)
    for row in filter_to_cut_buckets(bits).collect():
        rows_by_bucket[row.class_number, row.prefix].append((row.draw, row.id))
    return [sorted(rows_by_bucket[cut[:2]])[cut.rank] for cut in cuts]


def _class_index(label: Column, classes: Sequence[Any], label_type: str) -> Column:
    return array_position(constant(list(classes), f"array<{label_type}>"), label) - 1


def _find_cut_points(
    keys: DataFrame, allocate_quotas: Callable[[ClassSizes], Quotas], max_rows: int
) -> tuple[Quotas, list[list[dict]]]:
    """Return the quotas for ``(label, draw, id)`` rows and, per class, the start row of each split after the first."""
    buckets = keys.groupBy("label", _hash_prefix(BITS_PER_SCAN)).count()
    histogram = collect_at_most(
        buckets,
        MAX_CLASSES << BITS_PER_SCAN,
        "hash buckets; there are too many classes",
    )
    class_sizes = defaultdict(int)
    for name, _, count in sorted(histogram):
        class_sizes[name] += count
    quotas = allocate_quotas(class_sizes)
    class_numbers = {name: i for i, name in enumerate(class_sizes)}
    bucket_counts = {
        (class_numbers[name], prefix): count for name, prefix, count in histogram
    }
    cuts = [
        _refine_cut_point(_CutPoint(class_numbers[name], 0, rank, size), bucket_counts)
        for name, size in class_sizes.items()
        for rank in accumulate(quotas[name])
        if rank < size
    ]
    indexed_keys = keys.withColumn(
        "class_number",
        _class_index(col("label"), list(class_sizes), dict(keys.dtypes)["label"]),
    )
    boundaries = [[] for _ in class_sizes]
    for cut, (row_hash, row_id) in zip(
        cuts, _find_rows_at_cuts(indexed_keys, cuts, max_rows) if cuts else []
    ):
        boundaries[cut.class_number].append({"draw": row_hash, "id": row_id})
    return {name: quotas[name] for name in class_sizes}, boundaries


def split_by_quota(
    df: DataFrame,
    key: str,
    label: ColumnLike,
    split_names: Sequence[str | int],
    allocate_quotas: Callable[[ClassSizes], Quotas],
    seed: int = DEFAULT_SEED,
    max_rows: int = MAX_CANDIDATE_ROWS,
) -> Split:
    """Randomly split rows into the exact quotas that ``allocate_quotas`` computes from the label-sorted class sizes.

    ``key`` must be unique. Rows with a null label are not assigned to any split.
    """
    label = as_column(label)
    sort_cols = [seeded_hash(seed, key).alias("draw"), col(key).alias("id")]
    keys = (
        df.where(label.isNotNull()).select(label.alias("label"), *sort_cols).persist()
    )
    try:
        quotas, boundaries = _find_cut_points(keys, allocate_quotas, max_rows)
    finally:
        keys.unpersist()
    dtypes = dict(keys.dtypes)
    all_boundaries = constant(
        boundaries, f"array<array<struct<draw: bigint, id: {dtypes['id']}>>>"
    )
    class_boundaries = get(
        all_boundaries, _class_index(label, list(quotas), dtypes["label"]).cast("int")
    )
    split_cases = [
        when(struct(*sort_cols) >= get(class_boundaries, i), split_name)
        for i, split_name in enumerate(split_names[1:])
    ]
    return Split(
        coalesce(
            *reversed(split_cases), when(class_boundaries.isNotNull(), split_names[0])
        ),
        list(split_names),
        quotas,
    )


def allocate_proportionally(class_sizes: ClassSizes, count: int) -> dict[Any, int]:
    """Allocate ``count`` rows in proportion to class size by largest remainder, breaking ties in input order."""
    total = max(sum(class_sizes.values()), 1)
    allocation = {label: size * count // total for label, size in class_sizes.items()}
    labels_by_remainder = sorted(
        class_sizes, key=lambda label: -(class_sizes[label] * count % total)
    )
    for label in labels_by_remainder[: count - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def stratified_sample(
    df: DataFrame, key: str, label: ColumnLike, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a stratified sample of exactly ``size`` labelled rows, or all of them if there are fewer."""

    def allocate_quotas(class_sizes: ClassSizes) -> Quotas:
        sample_sizes = allocate_proportionally(
            class_sizes, min(size, sum(class_sizes.values()))
        )
        return {
            name: [sample_sizes[name], class_sizes[name] - sample_sizes[name]]
            for name in class_sizes
        }

    return df.where(
        split_by_quota(df, key, label, ["sample", "rest"], allocate_quotas, seed).column
        == "sample"
    )


def _holdout_sizes(
    class_sizes: ClassSizes, fraction: float
) -> tuple[dict[Any, int], dict[Any, int]]:
    """Return the remaining and holdout sizes per class when ``ceil(fraction * n)`` rows are held out."""
    holdout_sizes = allocate_proportionally(
        class_sizes, math.ceil(Fraction(str(fraction)) * sum(class_sizes.values()))
    )
    return {
        label: size - holdout_sizes[label] for label, size in class_sizes.items()
    }, holdout_sizes


def check_fractions(*fractions: float) -> None:
    """Raise ``ValueError`` unless every fraction is in [0, 1]."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie between 0 and 1: {fractions}")


def train_test_split(
    df: DataFrame,
    key: str,
    label: ColumnLike,
    test: float,
    seed: int = DEFAULT_SEED,
    val_of_rest: float = 0.0,
) -> Split:
    """Hold out a stratified ``test`` fraction, and optionally a fraction of the remaining rows as ``val``."""
    check_fractions(test, val_of_rest)
    split_names = ["test", "val", "train"] if val_of_rest else ["test", "train"]

    def allocate_quotas(class_sizes: ClassSizes) -> Quotas:
        remaining_sizes, test_sizes = _holdout_sizes(class_sizes, test)
        train_sizes, val_sizes = _holdout_sizes(remaining_sizes, val_of_rest)
        sizes_by_split = {"test": test_sizes, "val": val_sizes, "train": train_sizes}
        return {
            name: [sizes_by_split[split_name][name] for split_name in split_names]
            for name in class_sizes
        }

    return split_by_quota(df, key, label, split_names, allocate_quotas, seed)


def three_way_split(
    df: DataFrame,
    key: str,
    label: ColumnLike,
    holdout_fraction: float = 0.3,
    test_of_holdout: float = 0.5,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Hold rows out of ``train`` and divide them into ``val`` and ``test``, stratifying both stages."""
    check_fractions(holdout_fraction, test_of_holdout)

    def allocate_quotas(class_sizes: ClassSizes) -> Quotas:
        train_sizes, holdout_sizes = _holdout_sizes(class_sizes, holdout_fraction)
        val_sizes, test_sizes = _holdout_sizes(holdout_sizes, test_of_holdout)
        return {
            name: [train_sizes[name], val_sizes[name], test_sizes[name]]
            for name in class_sizes
        }

    return split_by_quota(
        df, key, label, ["train", "val", "test"], allocate_quotas, seed
    )


def ratio_split(
    df: DataFrame,
    key: str,
    train: float = 0.7,
    val: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split without stratification: ``floor(train * n)`` train rows, ``floor(val * n)`` val rows, the rest test."""
    check_fractions(train, val, train + val)

    def allocate_quotas(class_sizes: ClassSizes) -> Quotas:
        return {
            name: [int(train * n), int(val * n), n - int(train * n) - int(val * n)]
            for name, n in class_sizes.items()
        }

    return split_by_quota(
        df, key, lit("all"), ["train", "val", "test"], allocate_quotas, seed
    )


def stratified_kfold_split(
    df: DataFrame, key: str, label: ColumnLike, folds: int = 5, seed: int = DEFAULT_SEED
) -> Split:
    """Allocate rows to numbered folds round-robin by class, so per-class and total fold sizes differ by at most 1."""
    if folds < 2:
        raise ValueError(f"at least two folds are needed, not {folds}")

    def allocate_quotas(class_sizes: ClassSizes) -> Quotas:
        offsets = accumulate(class_sizes.values(), initial=0)
        return {
            name: [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
            for (name, size), offset in zip(class_sizes.items(), offsets)
        }

    return split_by_quota(df, key, label, range(folds), allocate_quotas, seed)
