"""Per-gene scores that compare the two classes of a group, and feature selection based on those scores."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doselens.functions.arrays import to_lists, to_matrix
from doselens.operators.blocks import SampleBlocks
from doselens.operators.expression import Matrix, Panel
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    stage,
    cross_join_catalogue,
)
from doselens.operators.ordering import top_per_group
from doselens.operators.responses import compute_class_sizes

DGE_GENES = 30
CHI2_GENES = 100

# A gene is expressed in a sample above this many counts per million.
EXPRESSION_THRESHOLD = 1

# Scores are rounded to this many decimals for ranking; ties are broken by gene in ascending order.
TIE_DECIMALS = 6

ABUNDANCE_FILTER = "n_expressed >= least(n_low, n_high)"

_CLASS_SIZE_AGGS = {"n_low": "count_if(label = 0)", "n_high": "count_if(label = 1)"}
_SUM_AGGS = {
    "n_expressed": f"count_if(value > {EXPRESSION_THRESHOLD})",
    "sum_low": "sum(if(label = 0, value, 0))",
    "sum_high": "sum(if(label = 1, value, 0))",
}
_VARIANCE_AGGS = {
    "var_low": "var_pop(if(label = 0, value, NULL))",
    "var_high": "var_pop(if(label = 1, value, NULL))",
}
_HAS_BOTH_CLASSES = "n_low > 0 AND n_high > 0"


def compute_class_totals(
    samples_df: DataFrame, keys: Sequence[str], panel: Panel
) -> DataFrame:
    """Aggregate labelled vectors into n_low, n_high, n_expressed, sum_low and sum_high per two-class group and gene."""
    cells_df = samples_df.selectExpr(
        *keys, "label", "posexplode(vector) AS (position, value)"
    )
    return panel.join(
        _aggregate_totals(
            cells_df, [*keys, "position"], _CLASS_SIZE_AGGS | _SUM_AGGS
        ).filter(_HAS_BOTH_CLASSES),
        "position",
    )


def compute_cohort_totals(
    cohorts_df: DataFrame, readings_df: DataFrame, with_squares: bool = False
) -> DataFrame:
    """Compute the same totals as ``compute_class_totals`` for checkpointed cohorts, without building a matrix.

    ``with_squares`` adds ``squares``, the sum of squared deviations from the class means.
    """
    totals_df = _aggregate_readings(
        cohorts_df, readings_df, ["drug"], _VARIANCE_AGGS if with_squares else {}
    ).filter(_HAS_BOTH_CLASSES)
    # Add the observed cells' sum of squares to a correction term for the missing cells, which count as zeros.
    class_squares_template = "read_{0} * var_{0} + pow(sum_{0}, 2) * (n_{0} - read_{0}) / n_{0} / greatest(read_{0}, 1)"
    squares_sql = " + ".join(map(class_squares_template.format, ("low", "high")))
    return (
        totals_df.withColumn("squares", F.expr(squares_sql))
        if with_squares
        else totals_df
    )


def compute_training_totals(folds_df: DataFrame, matrix: Matrix) -> DataFrame:
    """Compute the same totals as ``compute_class_totals`` for the training set of each drug and non-empty fold.

    Vectors are aggregated once per fold and each training set sums the other folds, so individual cells are not shuffled.
    """
    cells_df = matrix.rows_of(folds_df).selectExpr(
        "drug", "fold", "label", "posexplode(vector) AS (position, value)"
    )
    fold_totals_df = matrix.panel.join(
        _aggregate_totals(
            cells_df, ["drug", "fold", "position"], _CLASS_SIZE_AGGS | _SUM_AGGS
        ),
        "position",
    )
    window = Window.partitionBy("drug", "gene").orderBy("fold")
    frames = window.rowsBetween(Window.unboundedPreceding, -1), window.rowsBetween(
        1, Window.unboundedFollowing
    )
    other_fold_sums = {
        name: sum(F.zeroifnull(F.sum(name).over(frame)) for frame in frames)
        for name in _CLASS_SIZE_AGGS | _SUM_AGGS
    }
    return fold_totals_df.withColumns(other_fold_sums).filter(_HAS_BOTH_CLASSES)


def compute_mean_differences(totals_df: DataFrame) -> DataFrame:
    """Keep abundant genes and add ``log_fc``, the label 0 mean minus the label 1 mean. No log transform is applied."""
    return totals_df.filter(ABUNDANCE_FILTER).withColumn(
        "log_fc", F.expr("sum_low / n_low - sum_high / n_high")
    )


def select_by_difference(
    totals_df: DataFrame, keys: Sequence[str], num_genes: int = DGE_GENES
) -> DataFrame:
    """Select the top genes by absolute log_fc among those at or beyond the group's first or third quartile."""
    quartiles = F.expr("percentile(log_fc, array(0.25D, 0.75D))").over(
        Window.partitionBy(*keys)
    )
    tails_df = (
        compute_mean_differences(totals_df)
        .withColumn("_q", quartiles)
        .filter("log_fc <= _q[0] OR log_fc >= _q[1]")
    )
    return _select_top_genes(tails_df, keys, "abs(log_fc)", num_genes).select(
        *keys, "gene", "log_fc", "gene_rank"
    )


def select_by_chi2(
    totals_df: DataFrame, keys: Sequence[str], num_genes: int = CHI2_GENES
) -> DataFrame:
    """Select the top genes by chi-square score, comparing observed class sums with those expected from class sizes."""
    expected_df = totals_df.selectExpr(
        "*",
        "(sum_low + sum_high) * n_low / (n_low + n_high) AS due_low",
        "(sum_low + sum_high) * n_high / (n_low + n_high) AS due_high",
    )
    chi2_sql = "try_divide(pow(sum_low - due_low, 2), due_low) + try_divide(pow(sum_high - due_high, 2), due_high)"
    scored_df = expected_df.withColumn("chi2", F.expr(f"coalesce({chi2_sql}, 0)"))
    return _select_top_genes(scored_df, keys, "chi2", num_genes).select(
        *keys, "gene", "chi2", "gene_rank"
    )


def count_leave_one_out_chi2_selections(
    samples_df: DataFrame, panel: Panel, num_genes: int = CHI2_GENES
) -> DataFrame:
    """Count, per drug and gene, the leave-one-out splits in which chi-square selects the gene.

    Each split's class totals are the cohort totals minus one sample, so two passes cover all splits.
    ``samples_df`` holds checkpointed cohort rows with vectors; each class needs at least two samples.
    """
    blocks = SampleBlocks(samples_df.withColumn("n", F.lit(1).cast("bigint")), ["drug"])
    totals_ddl = "label int, n bigint, vector array<double>"
    totals_df = blocks.merge(
        blocks.map(_sum_vectors_by_class, totals_ddl),
        _sum_vectors_by_class,
        totals_ddl,
        2 * len(panel),
    )
    block_counts_df = blocks.map(
        lambda block, totals: _count_chi2_selections(block, totals, num_genes),
        "position int, frequency bigint",
        totals_df.drop("block"),
    )
    counts_df = aggregate(
        block_counts_df, ["drug", "position"], "sum(frequency) AS frequency"
    )
    gene_counts_df = panel.join(counts_df, "position").join(blocks.sizes(), "drug")
    return gene_counts_df.selectExpr("drug", "gene", "frequency", "n AS n_splits")


def _aggregate_readings(
    members_df: DataFrame,
    readings_df: DataFrame,
    keys: list[str],
    extra_aggs: dict[str, str],
) -> DataFrame:
    """Compute totals for every group and every observed gene. Missing cells are zeros that only add to class sizes."""
    cells_df = aggregate(
        readings_df, ["lab_id", "gene"], "zeroifnull(avg(value)) AS value"
    )
    labelled_df = cells_df.join(broadcast_if_small(members_df), "lab_id", "left")
    observed_count_aggs = {
        name.replace("n_", "read_"): expr
        for name, expr in _CLASS_SIZE_AGGS.items()
        if extra_aggs
    }
    sums_df = stage(
        _aggregate_totals(
            labelled_df, [*keys, "gene"], _SUM_AGGS | observed_count_aggs | extra_aggs
        )
    )
    grid_df = cross_join_catalogue(
        sums_df.select("gene").distinct(),
        stage(compute_class_sizes(members_df, keys)),
        "groups of samples",
    )
    return grid_df.join(sums_df, [*keys, "gene"], "left").fillna(0)


def _aggregate_totals(
    cells_df: DataFrame, keys: list[str], aggs: dict[str, str]
) -> DataFrame:
    return aggregate(
        cells_df, keys, *(f"{expr} AS {name}" for name, expr in aggs.items())
    )


def _select_top_genes(
    scored_df: DataFrame, keys: Sequence[str], score_sql: str, num_genes: int
) -> DataFrame:
    return top_per_group(
        scored_df,
        keys,
        [F.expr(f"round({score_sql}, {TIE_DECIMALS})").desc(), "gene"],
        num_genes,
        "gene_rank",
    )


def _compute_class_sums(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample counts and vector sums for labels 0 and 1."""
    class_mask = np.arange(2)[:, None] == rows["label"].to_numpy()
    return class_mask @ rows["n"].to_numpy(), class_mask.astype(float) @ to_matrix(
        rows["vector"]
    )


def _sum_vectors_by_class(rows: pa.Table) -> dict:
    class_sizes, class_sums = _compute_class_sums(rows)
    return {"label": [0, 1], "n": class_sizes, "vector": to_lists(class_sums)}


def _count_chi2_selections(block: pa.Table, totals: pa.Table, num_genes: int) -> dict:
    class_sizes, class_sums = _compute_class_sums(totals)
    values = to_matrix(block["vector"])
    is_high = block["label"].to_numpy()[:, None]
    sum_low = class_sums[0] - values * (1 - is_high)
    total = sum_low + (class_sums[1] - values * is_high)
    low_fraction = (class_sizes[0] - (1 - is_high)) / (class_sizes.sum() - 1)
    variance = total * low_fraction * (1 - low_fraction)
    chi2 = np.divide(
        (sum_low - total * low_fraction) ** 2,
        variance,
        out=np.zeros_like(total),
        where=total > 0,
    )
    top_positions = np.argsort(-chi2.round(TIE_DECIMALS), axis=1, kind="stable")[
        :, :num_genes
    ]
    frequency = np.bincount(top_positions.ravel())
    return {
        "position": np.flatnonzero(frequency),
        "frequency": frequency[frequency > 0],
    }
