"""Per-group statistics for summary tables, box plots, histograms and density curves."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, join_summary
from doselens.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    with_quantiles,
)
from doselens.session import get_parallelism

_WHISKER_IQR_FACTOR = 1.5
_DENSITY_FLOOR = 1e-12
_VALUES_PER_SALT = 1000


def compute_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, minimum, maximum and exact quartiles per group."""
    agg_exprs = (
        f"avg({value_col}) AS mean",
        f"stddev_samp({value_col}) AS std",
        f"min({value_col}) AS minimum",
        f"max({value_col}) AS maximum",
    )
    summary_df = compute_exact_quantiles(df, keys, value_col, QUARTILES, *agg_exprs)
    return summary_df.select(
        *keys, "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def compute_box_plots(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute quartiles, whiskers (the most extreme values within 1.5 IQR of the box) and the outlier count."""
    margin_sql = f"{_WHISKER_IQR_FACTOR}D * (q3 - q1)"
    return aggregate(
        with_quantiles(df.select(*keys, value_col), keys, value_col, QUARTILES),
        [*keys, "n", *QUARTILES],
        f"least(q1, min({value_col}) FILTER (WHERE {value_col} >= q1 - {margin_sql})) AS whisker_low",
        f"greatest(q3, max({value_col}) FILTER (WHERE {value_col} <= q3 + {margin_sql})) AS whisker_high",
        f"count_if({value_col} < q1 - {margin_sql} OR {value_col} > q3 + {margin_sql}) AS n_outliers",
    )


def compute_histograms(
    df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Count values in equal-width bins from min to max, including empty bins. Constant groups get a single bin."""
    ranges_df = aggregate(
        df, keys, "count(*) AS n", f"min({value_col}) AS lo", f"max({value_col}) AS hi"
    )
    binned_df = join_summary(df, ranges_df, keys).selectExpr(
        *keys,
        "lo",
        "hi",
        f"int(if(lo = hi, 0, least(floor(({value_col} - lo) * {num_bins} / (hi - lo)), {num_bins - 1}))) AS bin",
    )
    counts_df = aggregate(binned_df, [*keys, "lo", "hi", "bin"], "count(*) AS n")
    count_maps_df = aggregate(
        counts_df,
        [*keys, "lo", "hi"],
        "map_from_entries(collect_list(struct(bin, n))) AS counts",
    )
    return count_maps_df.selectExpr(
        "*", f"explode(sequence(0, if(lo = hi, 0, {num_bins - 1}))) AS bin_no"
    ).selectExpr(
        *keys,
        "bin_no",
        f"lo + bin_no * (hi - lo) / {num_bins} AS bin_start",
        f"lo + (bin_no + 1) * (hi - lo) / {num_bins} AS bin_end",
        "coalesce(try_element_at(counts, bin_no), 0) AS n",
    )


def compute_densities(
    df: DataFrame, keys: Sequence[str], value_col: str, num_points: int
) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth at evenly spaced points, skipping constant groups.

    Duplicate values are pre-aggregated into weights, so each distinct value is evaluated once per point.
    """
    stats_df = aggregate(
        df,
        keys,
        "count(*) AS n",
        f"min({value_col}) AS lo",
        f"max({value_col}) AS hi",
        f"stddev_samp({value_col}) * pow(count(*), -0.2D) AS bandwidth",
    ).filter("lo < hi")
    value_counts_df = aggregate(
        df.withColumnRenamed(value_col, "centre"),
        [*keys, "centre"],
        "count(*) AS weight",
    )
    salt = F.expr(f"pmod(hash(centre), ceil(n / {_VALUES_PER_SALT}))")
    grid_df = (
        join_summary(value_counts_df, stats_df, keys)
        .repartition(get_parallelism(df.sparkSession), *keys, salt)
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS point_no")
        .selectExpr(
            "*",
            f"if(point_no = {num_points - 1}, hi, lo + point_no * (hi - lo) / {num_points - 1}) AS point",
        )
    )
    kernel_sql = f"exp(-0.5D * pow((point - centre) / bandwidth, 2)) / (bandwidth * {math.sqrt(2 * math.pi)}D)"
    density_df = aggregate(
        grid_df,
        [*keys, "point_no"],
        f"max(point) AS {value_col}",
        f"sum(weight * {kernel_sql} / n) AS density",
    )
    return density_df.selectExpr(
        *keys,
        "point_no",
        value_col,
        f"if(density < {_DENSITY_FLOOR}, 0, density) AS density",
    )
