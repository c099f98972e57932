"""Assertions and brute-force reference implementations shared across test modules."""

import io
import tracemalloc
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from doselens.plans.shared_sql import FOLDS, MATRIX
from doselens.sources.tables import SCHEMAS


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak memory used by Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def run_duckdb(data_dir, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                path_glob = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS FROM read_parquet('{path_glob}')"
                )
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return ((positives > negatives) + 0.5 * (positives == negatives)).mean()


def load_cohorts_and_matrix(data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load all cohorts with their folds, and the dense sample-by-gene matrix, using DuckDB."""
    cohorts = run_duckdb(
        data_dir, f"WITH {FOLDS} FROM folds ORDER BY drug, lab_id"
    ).to_pandas()
    long_matrix = run_duckdb(data_dir, f"WITH {MATRIX} FROM matrix").to_pandas()
    return cohorts, long_matrix.pivot(index="lab_id", columns="gene", values="value")


def read_text_lines(directory) -> list[str]:
    """Read the lines of all part files in an output directory, in order."""
    return [
        line
        for part_file in sorted(Path(directory).glob("part-*"))
        for line in part_file.read_text("utf-8").splitlines()
    ]


def read_tsv_parts(directory) -> pd.DataFrame:
    part_files = sorted(Path(directory).glob("part-*"))
    return pd.concat(
        [pd.read_csv(part_file, sep="\t") for part_file in part_files],
        ignore_index=True,
    )
