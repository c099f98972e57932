"""Pivot readings (lab_id, gene, value) into a sample-by-gene matrix with one dense vector per sample.

Each cell is the mean of its valid readings, or 0 if there are none. In the clinical cohorts, the
features are variants or probes instead of genes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.functions.text import non_negative_or_null
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    fits_one_task,
    create_local_df,
    stage,
)
from doselens.operators.ordering import range_partitioned_totals
from doselens.operators.pivoting import pivot_mean_vectors
from doselens.session import task_rows

_MAX_FILTER_GENES = 1000


@dataclass(frozen=True)
class Panel:
    """The genes of a matrix in ascending order. ``table`` maps each ``gene`` to its vector ``position``."""

    size: int
    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Panel":
        """Build a panel from the distinct genes in ``df``. Large panels, such as variant panels, stay distributed."""
        spark = df.sparkSession
        genes_df = df.select("gene").distinct()
        collected_genes = sorted(
            row.gene for row in genes_df.take(task_rows(spark) + 1)
        )
        if len(collected_genes) <= task_rows(spark):
            return cls(
                len(collected_genes),
                create_local_df(
                    spark, enumerate(collected_genes), "position int, gene string"
                ),
            )
        numbered_df = range_partitioned_totals(genes_df, [], ["gene"], {"genes": "1"})
        positions_df = stage(
            numbered_df.selectExpr("int(cum_genes - 1) AS position", "gene")
        )
        return cls(positions_df.count(), positions_df)

    def __len__(self) -> int:
        return self.size

    def join(self, df: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Look up genes by position or positions by gene."""
        can_broadcast = self.size <= task_rows(df.sparkSession)
        return df.join(
            F.broadcast(self.table) if can_broadcast else self.table, on, how
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep rows whose gene is in the panel. Small panels use an IN filter to allow predicate pushdown."""
        if self.size <= _MAX_FILTER_GENES:
            return df.filter(
                F.col("gene").isin([row.gene for row in self.table.collect()])
            )
        return self.join(df, "gene", "left_semi")


@dataclass(frozen=True)
class Matrix:
    """Checkpointed sample ``vectors`` (lab_id, vector, n_filled) over the genes of a ``panel``."""

    vectors: DataFrame
    panel: Panel

    @classmethod
    def of(
        cls,
        readings_df: DataFrame,
        samples_df: DataFrame | None = None,
        panel: Panel | None = None,
    ) -> "Matrix":
        """Build the matrix for checkpointed ``samples_df``, or for all samples. The panel defaults to the readings' genes."""
        panel = Panel.of(readings_df) if panel is None else panel
        if samples_df is None:
            return cls(stage(build_dense_vectors(readings_df, panel)), panel)
        # Broadcast a small ID set to filter the scan. Join a large one after pivoting, when each hot key is a single row.
        ids_df = samples_df.select("lab_id")
        if fits_one_task(ids_df):
            return cls(
                stage(
                    build_dense_vectors(
                        readings_df.join(F.broadcast(ids_df), "lab_id", "left_semi"),
                        panel,
                    )
                ),
                panel,
            )
        return cls(
            stage(
                build_dense_vectors(readings_df, panel).join(
                    ids_df, "lab_id", "left_semi"
                )
            ),
            panel,
        )

    def rows_of(self, members_df: DataFrame) -> DataFrame:
        """Join each row of the checkpointed ``members_df`` to its sample's vector."""
        vector = F.col("vector").alias("vector", metadata={"width": len(self.panel)})
        return self.vectors.join(broadcast_if_small(members_df), "lab_id").select(
            *members_df.columns, vector
        )


def vector_length_sql(df: DataFrame) -> str:
    """Return SQL for the length of ``vector``, using column metadata when available to avoid moving the vectors."""
    return str(df.schema["vector"].metadata.get("width", "size(vector)"))


def counts_to_readings(gene_counts_df: DataFrame) -> DataFrame:
    """Convert raw gene counts to readings (lab_id, gene, value), with invalid values set to null."""
    return gene_counts_df.select(
        "lab_id", "gene", non_negative_or_null("cpm").alias("value")
    )


def log_transform(readings_df: DataFrame) -> DataFrame:
    """Replace ``value`` with log2(1 + value) to reduce the influence of very large counts."""
    return readings_df.withColumn("value", F.log2(1 + F.col("value")))


def build_dense_vectors(readings_df: DataFrame, panel: Panel) -> DataFrame:
    """Return each sample's ``vector`` and zero-filled gene count ``n_filled``. The panel must cover all its genes."""
    return pivot_mean_vectors(
        panel.join(readings_df, "gene"), ["lab_id"], str(len(panel)), filler=0.0
    )


def with_panel_vectors(
    samples_df: DataFrame, readings_df: DataFrame, panel: Panel
) -> DataFrame:
    """Add a vector over a small panel to each sample row. Samples with no readings in the panel get a zero vector."""
    joined_df = samples_df.join(
        build_dense_vectors(panel.restrict(readings_df), panel), "lab_id", "left"
    )
    return joined_df.selectExpr(
        *samples_df.columns,
        f"coalesce(vector, array_repeat(0D, {len(panel)})) AS vector",
    )


def subset_vectors(
    samples_df: DataFrame, genes_df: DataFrame, keys: list[str], panel: Panel
) -> DataFrame:
    """Restrict each sample's vector to its group's genes, in panel order.

    ``genes_df`` holds the keys and ``gene``. Keys missing from ``samples_df`` fan out each sample to one row per group.
    """
    positions_df = aggregate(
        panel.join(genes_df, "gene"),
        keys,
        "sort_array(collect_set(position)) AS _positions",
    )
    join_keys = [key for key in keys if key in samples_df.columns]
    joined_df = samples_df.join(
        F.broadcast(positions_df) if fits_one_task(genes_df) else positions_df,
        join_keys,
    )
    return joined_df.withColumn(
        "vector", F.expr("transform(_positions, p -> vector[p])")
    ).drop("_positions")
