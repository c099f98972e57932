"""Streaming jobs over the result files produced by running studies."""

from pyspark.sql import DataFrame, SparkSession

from doselens.operators.frames import aggregate, broadcast_if_small
from doselens.operators.metrics import compute_confusion_counts, with_rates
from doselens.operators.studies import OWES, n_ordered, was_ordered
from doselens.sources.results import holdout_predictions
from doselens.sources.tables import RUN_KEYS, read_table
from doselens.streaming.tables import Pace, StreamJob


def stream_holdout_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each study's confusion counts, deduplicating redelivered rows."""
    job = StreamJob(spark, data_dir, output, "stream_holdout_confusion", pace)
    keys = ["study_id", "drug", "selector", "classifier"]
    table = job.upsert(
        "counts",
        with_rates(
            compute_confusion_counts(
                holdout_predictions(job.read("holdout_results")), keys
            )
        ),
        keys,
    )
    job.run()
    return table.current()


def stream_gene_counter(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count how often each gene is selected per drug and selector, across all studies, as gene lists arrive."""
    job = StreamJob(spark, data_dir, output, "stream_gene_counter", pace)
    genes_df = read_table(spark, data_dir, "genes")
    keys = ["drug", "selector", "gene"]
    selections_df = job.read("selected_genes").filter("gene IS NOT NULL")
    deduplicated_df = selections_df.select(
        *keys, "study_id", "iteration", "split_name"
    ).distinct()
    counts_df = aggregate(deduplicated_df, keys, "count(*) AS frequency")
    enriched_df = counts_df.join(broadcast_if_small(genes_df), "gene").select(
        *keys, "symbol", "frequency"
    )
    table = job.upsert("counter", enriched_df, keys)
    job.run()
    return table.current()


def stream_study_progress(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Track which studies have all their hold-out results and are ready for a report."""
    job = StreamJob(spark, data_dir, output, "stream_study_progress", pace)
    studies_df = (
        read_table(spark, data_dir, "studies")
        .filter(OWES["hold_out"])
        .withColumn("n_ordered", n_ordered())
    )
    runs_df = (
        job.read("holdout_results")
        .select(*RUN_KEYS)
        .distinct()
        .join(broadcast_if_small(studies_df), "study_id")
    )
    progress_df = aggregate(
        runs_df.withColumn("ordered", was_ordered()),
        ["study_id"],
        "max(n_ordered) AS n_ordered",
        "count_if(ordered) AS n_arrived",
        "count_if(NOT ordered) AS n_unordered",
    ).selectExpr("*", "n_arrived > 0 AND n_arrived = n_ordered AS complete")
    table = job.upsert("studies", progress_df, ["study_id"])

    new_studies_df = studies_df.join(table.current(), "study_id", "left_anti")
    initial_progress_exprs = (
        "0L AS n_arrived",
        "0L AS n_unordered",
        "false AS complete",
    )
    table.upsert(
        new_studies_df.selectExpr("study_id", "n_ordered", *initial_progress_exprs)
    )
    job.run()
    return table.current()
