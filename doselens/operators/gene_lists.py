"""Count and compare lists of selected genes. Lists have no duplicates, so their size is bounded by the gene panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, broadcast_if_small, catalogue_to_array
from doselens.operators.groups import Groups


def filter_known_genes(selections_df: DataFrame, genes_df: DataFrame) -> DataFrame:
    """Return the selections whose gene is in ``genes_df``."""
    return selections_df.join(
        broadcast_if_small(genes_df.select("gene")), "gene", "left_semi"
    )


def filter_unknown_genes(selections_df: DataFrame, genes_df: DataFrame) -> DataFrame:
    """Return the selections whose gene is null or missing from ``genes_df``, with a ``reason`` column."""
    unmatched_df = selections_df.join(
        broadcast_if_small(genes_df.select("gene")), "gene", "left_anti"
    )
    return unmatched_df.selectExpr(
        *selections_df.columns,
        "if(gene IS NULL, 'null_gene', 'unknown_gene') AS reason",
    )


def count_selections(
    selections_df: DataFrame, keys: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Compute selection ``frequency`` per group and gene as the distinct count of ``distinct_cols``."""
    return aggregate(
        selections_df,
        [*keys, "gene"],
        f"count(DISTINCT {', '.join(distinct_cols)}) AS frequency",
    )


def count_selections_by_group(
    selections: Groups, distinct_cols: Sequence[str]
) -> DataFrame:
    """Compute ``count_selections`` with the output partitioned by the group keys."""
    return selections.combine(
        lambda ordinary_df: _count_partitioned_selections(
            ordinary_df, selections.keys, distinct_cols
        ),
        lambda hot_df: count_selections(
            hot_df, selections.keys, distinct_cols
        ).repartition(*selections.keys),
    )


def rank_all_genes(
    counts_df: DataFrame, keys: Sequence[str], genes_df: DataFrame
) -> DataFrame:
    """Return symbol, frequency and ``gene_rank`` for every gene of ``genes_df`` in each group, ignoring unknown genes.

    Only selected genes need to be ranked by frequency; the rest are appended in name order.
    """
    known_genes_df = broadcast_if_small(genes_df.withColumn("is_known", F.lit(True)))
    selected_sql = "sort_array(collect_list(struct(-frequency, gene, frequency)) FILTER (WHERE is_known)) AS chosen"
    gene_lists_df = aggregate(
        counts_df.join(known_genes_df, "gene", "left"), keys, selected_sql
    )
    ordered_genes_sql = (
        "concat(chosen.gene, sort_array(array_except(listed.gene, chosen.gene)))"
    )
    ranked_df = (
        gene_lists_df.withColumn(
            "listed", catalogue_to_array(genes_df.select("gene"), "genes")
        )
        .selectExpr(
            *keys, "chosen", f"posexplode({ordered_genes_sql}) AS (position, gene)"
        )
        .selectExpr(
            *keys,
            "gene",
            "zeroifnull(get(chosen, position).frequency) AS frequency",
            "position",
        )
    )
    return ranked_df.join(known_genes_df, "gene").selectExpr(
        *keys, "gene", "symbol", "frequency", "position + 1 AS gene_rank"
    )


def pair_gene_lists(
    selections_df: DataFrame, keys: Sequence[str], selector_a: str, selector_b: str
) -> DataFrame:
    """Collect two selectors' genes into ``genes_a`` and ``genes_b``, keeping groups where both are non-empty."""
    selector = F.col("selector")
    gene_lists_df = (
        selections_df.filter(selector.isin(selector_a, selector_b))
        .groupBy(*keys)
        .agg(
            F.collect_set(F.when(selector == selector_a, F.col("gene"))).alias(
                "genes_a"
            ),
            F.collect_set(F.when(selector == selector_b, F.col("gene"))).alias(
                "genes_b"
            ),
        )
    )
    return gene_lists_df.filter("size(genes_a) > 0 AND size(genes_b) > 0")


def overlap_columns(a_only_alias: str, b_only_alias: str) -> list[Column]:
    """Return columns for the Venn counts of genes_a and genes_b, and their intersection as a comma-separated string."""
    intersection_sql = "array_intersect(genes_a, genes_b)"
    return [
        F.expr(f"bigint(size(genes_a) - size({intersection_sql})) AS {a_only_alias}"),
        F.expr(f"bigint(size(genes_b) - size({intersection_sql})) AS {b_only_alias}"),
        F.expr(f"bigint(size({intersection_sql})) AS n_shared"),
        F.expr(f"array_join(sort_array({intersection_sql}), ',') AS shared_genes"),
    ]


def _count_partitioned_selections(
    selections_df: DataFrame, keys: Sequence[str], distinct_cols: Sequence[str]
) -> DataFrame:
    """Compute ``count_selections`` for rows that are already partitioned by the keys.

    A window sort buffers a task's rows once, whereas COUNT(DISTINCT) would hold them in several hash tables.
    """
    all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in distinct_cols))
    window = Window.partitionBy(*keys, "gene").orderBy(
        *(F.when(all_non_null, F.col(name)).desc() for name in distinct_cols)
    )
    frequency = F.dense_rank().over(window) - (~all_non_null).cast("bigint")
    is_last = F.lead(F.lit(False), default=True).over(window)
    ranked_df = selections_df.select(
        *keys, "gene", frequency.alias("frequency"), is_last.alias("is_last")
    )
    return ranked_df.filter("is_last").drop("is_last")
