"""Streaming jobs over incoming drug screen measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.functions.text import finite_or_null
from doselens.operators.frames import aggregate
from doselens.operators.responses import filter_valid_responses
from doselens.streaming.tables import Pace, StreamJob


def stream_weekly_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate responses per drug and week (starting Monday) to detect drift that would shift class thresholds."""
    job = StreamJob(spark, data_dir, output, "stream_weekly_responses", pace)
    timestamped_df = filter_valid_responses(job.read("drug_responses")).filter(
        "measured_at IS NOT NULL"
    )
    keys = ["drug", "week_start"]
    weekly_df = aggregate(
        timestamped_df.withColumn(
            "week_start", F.expr("trunc(date(measured_at), 'week')")
        ),
        keys,
        "count(*) AS n",
        "avg(auc) AS mean_auc",
        "min(auc) AS min_auc",
        "max(auc) AS max_auc",
    )
    table = job.upsert("weeks", weekly_df, keys)
    job.run()
    return table.current()


def stream_latest_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest response per inhibitor and sample by measurement time, regardless of arrival order."""
    job = StreamJob(spark, data_dir, output, "stream_latest_responses", pace)
    rejection_reason = (
        F.when(F.isnull("inhibitor"), "no_inhibitor")
        .when(F.isnull("lab_id"), "no_sample")
        .when(finite_or_null("auc").isNull(), "no_auc")
    )
    responses_df = job.read("drug_responses").withColumn("reason", rejection_reason)
    job.append("quarantine", responses_df.filter("reason IS NOT NULL"))

    keys = ["inhibitor", "lab_id"]
    aggregated_df = aggregate(
        responses_df.filter("reason IS NULL").withColumn(
            "ic50", finite_or_null("ic50")
        ),
        keys,
        "max(struct(measured_at, row_id, auc, ic50)) AS latest",
        "count(*) AS n_measurements",
    )
    latest_df = aggregated_df.select(
        *keys, "latest.row_id", "latest.auc", "latest.ic50", "n_measurements"
    )
    table = job.upsert("responses", latest_df, keys)
    job.run()
    return table.current()
