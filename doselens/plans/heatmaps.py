"""Jobs for each drug's heat map of curated genes: scaling, clustering and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from doselens.operators import clustering, neighbours
from doselens.operators.expression import Panel
from doselens.operators.frames import run_concurrently, stage
from doselens.operators.sampling import SEED
from doselens.operators.scaling import ScaledGenes
from doselens.plans.inputs import load_cohorts, load_readings
from doselens.sources.output import job_output
from doselens.sources.tables import read_table


def heatmap_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale each of a drug's curated genes to [0, 1] across its cohort."""
    scaled_genes, panel = _load_scaled_cohorts(spark, data_dir)
    cells = stage(scaled_genes.cells())
    with job_output(spark, output, "heatmap_matrix") as out:
        missing_genes = panel.join(
            _read_curated_genes(spark, data_dir), "gene", "left_anti"
        )
        out.tsv("missing_genes", missing_genes.select("drug", "gene").distinct())
        out.parquet("matrix", cells, by=["drug"], order=["lab_id", "gene"])
    return cells


def gene_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the average-linkage dendrogram of each drug's curated genes, with one row per merge."""
    dendrograms = clustering.build_gene_dendrograms(
        *_load_scaled_vectors(spark, data_dir)
    )
    merges = dendrograms.selectExpr("drug", "posexplode(merges) AS (position, merge)")
    return merges.selectExpr("drug", "position + 1 AS step", "merge.*")


def clustered_heatmap_order(
    spark: SparkSession,
    data_dir: str,
    pivots: int = clustering.DEFAULT_PIVOTS,
    seed: int = SEED,
) -> DataFrame:
    """Return the zero-based position of each sample and gene along its axis of the clustered heat map."""
    samples, genes = _load_scaled_vectors(spark, data_dir)
    sample_order = clustering.order_samples(samples, pivots, seed).join(
        samples, ["drug", "lab_id"]
    )
    gene_order = clustering.build_gene_dendrograms(samples, genes).selectExpr(
        "drug", "posexplode(leaves) AS (position, gene)"
    )
    return sample_order.selectExpr(
        "drug", "'sample' AS axis", "position", "lab_id AS item", "label"
    ).unionByName(
        gene_order.selectExpr(
            "drug", "'gene' AS axis", "position", "gene AS item", "int(NULL) AS label"
        )
    )


def sample_clusters(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Cluster each drug's samples with k-means (k=2) on curated genes only, to check whether the classes separate."""
    return clustering.cluster_two_means(
        _load_scaled_vectors(spark, data_dir)[0], seed=seed
    ).drop("vector")


def sample_neighbours(
    spark: SparkSession,
    data_dir: str,
    count: int = neighbours.DEFAULT_NEIGHBOURS,
    recall: float = neighbours.DEFAULT_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Find each sample's approximate nearest neighbours on a drug's curated genes, at roughly the given ``recall``."""
    return neighbours.find_nearest_neighbours(
        _load_scaled_vectors(spark, data_dir)[0], count, recall, seed
    )


def _read_curated_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "curated_genes").dropna()


def _load_scaled_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[ScaledGenes, Panel]:
    """Return the scaled cohorts and the panel of curated genes that have readings."""
    curated_genes = _read_curated_genes(spark, data_dir)
    readings = load_readings(spark, data_dir)
    cohorts, panel = run_concurrently(
        spark,
        lambda: load_cohorts(spark, data_dir),
        lambda: Panel.of(Panel.of(readings).join(curated_genes, "gene")),
    )
    return ScaledGenes.of(cohorts, curated_genes, readings, panel), panel


def _load_scaled_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scaled_genes, _ = _load_scaled_cohorts(spark, data_dir)
    return scaled_genes.vectors(), scaled_genes.genes()
