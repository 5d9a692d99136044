"""Helpers for building small tables and comparing results."""

import math
import tracemalloc
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.catalog import SCHEMAS
from modelyard.sources.small import arrow_schema


def write_table(folder, table: str, rows: list[dict]) -> str:
    """Write rows to Parquet using the table's catalog schema. Omitted columns are written as null."""
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table])),
        Path(folder, f"{table}.parquet"),
    )
    return str(folder)


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def read_output_rows(folder, table: str) -> list[dict]:
    """Read the rows of a job's output table."""
    return pq.read_table(Path(folder, table)).to_pylist()


def count_parquet_rows(folder) -> int:
    """Count the rows in all Parquet files under a directory, recursively."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def collect_sorted_records(df, *sort_columns: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def measure_peak_memory(func) -> int:
    """Return the peak bytes allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def list_shuffle_files(spark) -> set[Path]:
    """Return the paths of a local Spark session's shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def is_number(value) -> bool:
    return value is not None and math.isfinite(value)


def read_complete_vectors(folder, dataset) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and labels (NaN if missing) of rows with a complete vector, sorted by id."""
    rows = [
        (row[dataset.key], row[dataset.vector], row[dataset.label])
        for row in read_rows(folder, dataset.table)
        if len(row[dataset.vector] or []) == dataset.width
        and all(map(is_number, row[dataset.vector]))
    ]
    ids, vectors, labels = zip(*sorted(rows))
    return np.array(ids), np.array(vectors, float), np.array(labels, float)


def compute_pairwise_distances(
    vectors: np.ndarray, metric: str = "euclidean"
) -> np.ndarray:
    """Return the pairwise distance matrix, with the diagonal set to infinity."""
    if metric in ("cosine", "correlation"):
        centered = vectors - (metric == "correlation") * vectors.mean(
            axis=1, keepdims=True
        )
        normalized = centered / np.linalg.norm(centered, axis=1, keepdims=True)
        distances = 1 - normalized @ normalized.T
    else:
        distances = np.array(
            [
                np.linalg.norm(
                    vectors - vector, 1 if metric == "manhattan" else 2, axis=1
                )
                for vector in vectors
            ]
        )
    return distances + np.diag(np.full(len(vectors), np.inf))


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected


def _sort_key(row: dict) -> tuple:
    """Sort by exact-valued columns first, so floating-point rounding cannot change the row order."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.9g}" for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that both lists have the same rows, columns and types, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def run_sql(folder, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table in [name for name in [*SCHEMAS, "benchmark"] if name in sql]:
            connection.read_parquet(str(Path(folder, f"{table}.parquet"))).create_view(
                table
            )
        return pa.table(connection.sql(sql))
