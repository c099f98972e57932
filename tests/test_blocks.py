from pyspark.sql import functions as F

from doselens.operators.blocks import SampleBlocks
from doselens.session import TASK_CELLS
from tests.helpers import session_settings


def make_sample_blocks(spark, num_samples):
    samples_df = spark.range(num_samples).selectExpr(
        "'d' AS drug", "string(id) AS lab_id", "array(1D, 2D) AS vector"
    )
    return SampleBlocks(samples_df, ["drug"])


def test_block_and_task_sizes_stay_bounded_for_large_inputs(spark):
    with session_settings(spark, {TASK_CELLS: "50000"}):
        block_sizes_df = make_sample_blocks(spark, 400_000).map(
            lambda block: {"n": [len(block)]}, "n int"
        )
        result_df = block_sizes_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_df.n.sum() == 400_000
    assert result_df.n.max() < 2000
    assert result_df.groupby("task").n.sum().max() < 27_000


def test_merge_reserves_memory_for_intermediate_copies(spark):
    blocks = make_sample_blocks(spark, 6000)
    block_sizes_df = blocks.map(lambda block: {"n": [len(block)]}, "n int")
    merged_df = blocks.merge(
        block_sizes_df,
        lambda partials: {"n": [partials["n"].to_numpy().sum()]},
        "n int",
        1_000_000,
    ).toPandas()
    assert (blocks.most_blocks, len(merged_df), merged_df.n.sum()) == (4, 2, 6000)
