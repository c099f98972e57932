"""Jobs that count and compare the gene lists of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.operators.families import FAMILY_EXCLUSIONS, Exclusions, per_family
from doselens.operators.frames import aggregate, stage
from doselens.operators.gene_lists import (
    count_selections_by_group,
    count_selections,
    filter_known_genes,
    overlap_columns,
    pair_gene_lists,
    rank_all_genes,
    filter_unknown_genes,
)
from doselens.operators.groups import Groups
from doselens.operators.sampling import HOLD_OUT
from doselens.sources.output import job_output
from doselens.sources.tables import RUN_KEYS, read_table


def fold_gene_counter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count how many cross-validation folds of each run selected each gene."""
    fold_selections = _read_fold_selections(spark, data_dir)
    genes = read_table(spark, data_dir, "genes")
    with job_output(spark, output, "fold_gene_counter") as out:
        out.parquet("quarantine", filter_unknown_genes(fold_selections, genes))
        counts = stage(_count_fold_selections(fold_selections, genes))
        out.tsv(
            "counter",
            counts.sortWithinPartitions(*RUN_KEYS, F.desc("frequency"), "gene"),
        )
    return counts


def family_fold_gene_counter(
    spark: SparkSession, data_dir: str, excluded: Exclusions = FAMILY_EXCLUSIONS
) -> DataFrame:
    """Join fold selection counts to drug families to find genes that recur across related drugs."""
    counts = _count_fold_selections(
        _read_fold_selections(spark, data_dir), read_table(spark, data_dir, "genes")
    )
    return per_family(counts, read_table(spark, data_dir, "drug_families"), excluded)


def family_gene_counter(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    excluded: Exclusions = FAMILY_EXCLUSIONS,
) -> DataFrame:
    """For the drugs of each family, count how many iterations selected each gene for the hold-out model."""
    holdout_selections = _read_selections(spark, data_dir).filter(
        F.col("split_name") == HOLD_OUT
    )
    method_keys = ["study_id", "drug", "selector", "classifier"]
    counts = count_selections(
        filter_known_genes(holdout_selections, read_table(spark, data_dir, "genes")),
        method_keys,
        ["iteration"],
    )
    family_counts = stage(
        per_family(counts, read_table(spark, data_dir, "drug_families"), excluded)
    )
    sort_cols = [
        F.desc("frequency"),
        "gene",
        "drug_family",
        "study_id",
        "selector",
        "classifier",
    ]
    with job_output(spark, output, "family_gene_counter") as out:
        out.tsv("by_drug", family_counts, by=["drug"], order=sort_cols)
        out.tsv("combined", family_counts, order=[*sort_cols, "drug"])
    return family_counts


def gene_counter_with_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all known genes per study, iteration and drug by selection frequency across selectors and splits."""
    groups = Groups.of(
        _read_selections(spark, data_dir), ["study_id", "iteration", "drug"]
    )
    counts = count_selections_by_group(groups, ["selector", "split_name"])
    return rank_all_genes(counts, groups.keys, read_table(spark, data_dir, "genes"))


def selector_overlap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the overlap between the differential expression and SHAP gene lists for each drug and split."""
    keys = ["study_id", "iteration", "drug", "classifier", "split_name"]
    paired_lists = pair_gene_lists(
        _read_selections(spark, data_dir), keys, "dge", "shap"
    )
    overlaps = stage(
        paired_lists.select(*keys, *overlap_columns("dge_only", "shap_only"))
    )
    with job_output(spark, output, "selector_overlap") as out:
        out.tsv(
            "shared_genes",
            overlaps,
            by=["drug", "split_name"],
            order=["study_id", "iteration", "classifier"],
        )
    return overlaps


def union_gene_selection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the gene lists for selector 'all' as the union of the SHAP and differential expression lists."""
    keys = ["study_id", "iteration", "drug", "split_name"]
    paired_lists = stage(
        pair_gene_lists(_read_selections(spark, data_dir), keys, "shap", "dge")
    )
    gene_union = paired_lists.selectExpr(
        "*", "explode(array_union(genes_a, genes_b)) AS gene"
    ).selectExpr(
        *keys,
        "gene",
        "array_contains(genes_a, gene) AS by_shap",
        "array_contains(genes_b, gene) AS by_dge",
    )
    with job_output(spark, output, "union_gene_selection") as out:
        out.parquet("gene_lists/selector=all", gene_union)
    return gene_union


def drug_gene_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between the gene lists of each pair of drugs in the same split.

    Each list is collected into one row first, so the self-join pairs a study's few drugs rather than gene rows.
    """
    keys = ["study_id", "iteration", "selector", "classifier", "split_name"]
    selections = _read_selections(spark, data_dir).filter("gene IS NOT NULL")
    gene_lists = aggregate(selections, [*keys, "drug"], "collect_set(gene) AS genes")
    left, right = (
        gene_lists.selectExpr(*keys, f"drug AS drug_{side}", f"genes AS genes_{side}")
        for side in "ab"
    )
    pairs = left.join(right, keys).filter("drug_a < drug_b")
    return pairs.select(*keys, "drug_a", "drug_b", *overlap_columns("a_only", "b_only"))


def _read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "selected_genes")


def _read_fold_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_selections(spark, data_dir).filter(F.col("split_name") != HOLD_OUT)


def _count_fold_selections(fold_selections: DataFrame, genes: DataFrame) -> DataFrame:
    return count_selections_by_group(
        Groups.of(fold_selections, RUN_KEYS).map(
            lambda df: filter_known_genes(df, genes)
        ),
        ["split_name"],
    )
