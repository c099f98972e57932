from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from doselens.learning.training import to_training_examples
from doselens.operators import pivoting
from doselens.operators.expression import (
    Matrix,
    Panel,
    subset_vectors,
    vector_length_sql,
    with_panel_vectors,
)
from doselens.operators.pivoting import pivot_mean_vectors
from doselens.session import TASK_CELLS, TASK_ROWS
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    measure_peak_memory,
)

READINGS_SCHEMA = "lab_id string, gene string, value double"


@pytest.fixture(scope="module")
def readings():
    """Return unordered readings for a wide panel, with missing entries, nulls and a hot key on a third of the rows."""
    rng = np.random.default_rng(21)
    num_rows = 30_000
    return pd.DataFrame(
        {
            "lab_id": np.where(
                rng.random(num_rows) < 1 / 3,
                "control",
                rng.integers(25, size=num_rows).astype(str),
            ),
            "gene": [f"g{i:04d}" for i in rng.integers(1300, size=num_rows)],
            "value": pd.Series(rng.lognormal(size=num_rows), dtype="Float64").mask(
                rng.random(num_rows) < 0.1
            ),
        }
    )


@pytest.mark.parametrize(
    ("task_cells", "batch_rows"), [("16000000", "10000"), ("25000", "7")]
)
def test_vectors_match_pandas_pivot(spark, readings, task_cells, batch_rows):
    settings = {
        TASK_CELLS: task_cells,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    readings_df = spark.createDataFrame(readings, READINGS_SCHEMA).repartition(3)
    with session_settings(spark, {**settings, TASK_ROWS: batch_rows}):
        matrix = Matrix.of(readings_df)
    actual = matrix.vectors.toPandas().sort_values("lab_id")
    expected = (
        readings.groupby(["lab_id", "gene"]).value.mean().unstack().sort_index(axis=1)
    )
    assert list(actual.lab_id) == list(expected.index)
    assert sorted(matrix.panel.table.collect()) == list(enumerate(expected.columns))
    np.testing.assert_allclose(
        np.stack(actual.vector), expected.fillna(0).to_numpy(float), rtol=1e-12
    )
    assert list(actual.n_filled) == list(expected.isna().sum(axis=1))


@pytest.mark.usefixtures("any_task_size")
def test_pivot_supports_per_key_width_and_preserves_nulls(spark):
    rows = [
        ("a", 3, 0, 1.0),
        ("a", 3, 0, 2.0),
        ("a", 3, 2, None),
        ("b", 1, 0, None),
        ("", 2, 1, 0.0),
    ]
    df = spark.createDataFrame(
        rows, "key string, width int, position int, value double"
    )
    actual = (
        pivot_mean_vectors(df, ["key", "width"], "width", filler=None)
        .drop("width")
        .orderBy("key")
        .collect()
    )
    assert actual == [("", [None, 0], 1), ("a", [1.5, None, None], 2), ("b", [None], 1)]


@pytest.mark.usefixtures("any_task_size")
def test_matrix_filters_to_requested_samples(spark):
    readings_df = spark.createDataFrame(
        [("a", "g1", 1.0), ("b", "g2", 2.0), ("c", "g1", None)], READINGS_SCHEMA
    )
    sample_ids_df = spark.createDataFrame(
        [("a",), ("a",), ("c",), ("unsequenced",)], "lab_id string"
    )
    assert sorted(Matrix.of(readings_df, sample_ids_df).vectors.collect()) == [
        ("a", [1, 0], 1),
        ("c", [0, 0], 2),
    ]


def test_sample_without_panel_genes_gets_zero_vector(spark):
    readings_df = spark.createDataFrame(
        [("a", "g1", 1.0), ("b", "g2", 2.0)], READINGS_SCHEMA
    )
    actual = with_panel_vectors(
        readings_df.select("lab_id"),
        readings_df,
        Panel.of(readings_df.where("gene = 'g2'")),
    )
    assert sorted(actual.collect()) == [("a", [0]), ("b", [2])]


def test_static_vector_length_is_preserved_by_cast_but_not_by_subsetting(spark):
    readings_df = spark.createDataFrame(
        [("a", "g1", 1.0), ("a", "g2", 2.0)], READINGS_SCHEMA
    )
    matrix = Matrix.of(readings_df)
    samples_df = matrix.rows_of(
        spark.createDataFrame([("d", "a", 1)], "drug string, lab_id string, label int")
    )
    selected_genes_df = spark.createDataFrame([("d", "g2")], "drug string, gene string")
    assert (
        vector_length_sql(samples_df)
        == vector_length_sql(to_training_examples(samples_df))
        == "2"
    )
    assert (
        vector_length_sql(
            to_training_examples(
                subset_vectors(samples_df, selected_genes_df, ["drug"], matrix.panel)
            )
        )
        == "size(vector)"
    )


def test_empty_input_returns_empty_matrix(spark):
    matrix = Matrix.of(spark.createDataFrame([], READINGS_SCHEMA))
    assert (matrix.vectors.count(), len(matrix.panel)) == (0, 0)


def test_packing_many_batches_uses_bounded_memory(spark):
    def generate_batches():
        for cell_ids in np.arange(2_000_000).reshape(-1, 10_000):
            yield pa.record_batch(
                {
                    "key": cell_ids // 400,
                    "position": cell_ids % 400,
                    "value": cell_ids / 2,
                }
            )

    baseline_bytes = pa.total_allocated_bytes()
    chunk_size = pivoting._get_chunk_size(spark.range(1))
    allocated_bytes = [
        pa.total_allocated_bytes() - baseline_bytes
        for _ in pivoting._pack_readings(["key"], chunk_size, generate_batches())
    ]
    assert max(allocated_bytes) < 32 * 2**20


def packed_with_peak_bytes(readings):
    """Return the packed readings and peak bytes used. Run in a new process, as Arrow's peak cannot be reset."""
    [packed], peak_bytes = measure_peak_memory(
        lambda: list(
            pivoting._pack_readings(["key"], len(readings), readings.to_batches(10_000))
        )
    )
    return packed, peak_bytes + pa.default_memory_pool().max_memory()


def test_packing_peak_memory_is_small_multiple_of_input_size():
    cell_ids = np.random.default_rng(22).permutation(200_000)
    readings = pa.table(
        {
            "key": (cell_ids // 400).astype(str),
            "position": np.int32(cell_ids % 400),
            "value": cell_ids / 2,
        }
    )
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        packed, peak_bytes = executor.submit(packed_with_peak_bytes, readings).result()
    assert peak_bytes < 5 * readings.nbytes
    assert len(packed) == 500 * 7
    assert [
        packed[column].flatten().sum().as_py() for column in ("sums", "counts")
    ] == [cell_ids.sum() / 2, len(cell_ids)]


@pytest.mark.usefixtures("tiny_tasks")
def test_join_with_large_table_packs_readings_into_arrays(spark, readings):
    readings_df = spark.createDataFrame(readings, READINGS_SCHEMA)
    samples_df = spark.range(20).selectExpr("string(id) AS lab_id", "id AS place")
    joined_df = pivoting.join_readings(readings_df, samples_df, ["lab_id"])
    assert "MapInArrow" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, samples_df.join(readings_df, "lab_id"), tolerance=0)
