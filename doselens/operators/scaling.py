"""Per-gene min-max scaling of each drug's listed genes across its cohort."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.expression import Panel, with_panel_vectors
from doselens.operators.frames import (
    aggregate,
    broadcast_catalogue,
    broadcast_if_small,
    stage,
)


@dataclass(frozen=True)
class ScaledGenes:
    """Staged ``samples`` with unscaled vectors, and a validated lookup table of min/max ``ranges`` per drug and gene."""

    samples: DataFrame
    ranges: DataFrame

    @classmethod
    def of(
        cls,
        cohorts: DataFrame,
        drug_genes: DataFrame,
        readings: DataFrame,
        panel: Panel,
    ) -> "ScaledGenes":
        """Compute the min and max of each (drug, gene) pair in ``drug_genes`` whose gene is in the panel."""
        genes = broadcast_if_small(panel.join(drug_genes, "gene"))
        samples = stage(
            with_panel_vectors(
                cohorts.join(genes, "drug", "left_semi"), readings, panel
            )
        )
        min_max_exprs = ("min(vector[position]) AS lo", "max(vector[position]) AS hi")
        ranges = aggregate(
            samples.join(genes, "drug"), ["drug", "gene", "position"], *min_max_exprs
        )
        return cls(samples, broadcast_catalogue(ranges, "listed genes"))

    def cells(self) -> DataFrame:
        """Return one row per drug, sample and gene; ``scaled`` is null for a constant gene."""
        return self.samples.join(self.ranges, "drug").selectExpr(
            "drug",
            "lab_id",
            "gene",
            "label",
            "try_divide(vector[position] - lo, hi - lo) AS scaled",
        )

    def vectors(self) -> DataFrame:
        """Stage and return one scaled vector per drug and sample, excluding constant genes."""
        scaled_expr = "transform(ranges, gene -> (vector[gene.position] - gene.lo) / (gene.hi - gene.lo)) AS vector"
        joined = self.samples.join(F.broadcast(self._varying()), "drug")
        return stage(joined.selectExpr("drug", "lab_id", "label", scaled_expr))

    def genes(self) -> DataFrame:
        """Return each drug's array of non-constant ``genes``, in vector order."""
        return self._varying().selectExpr("drug", "ranges.gene AS genes")

    def _varying(self) -> DataFrame:
        ranges_expr = (
            "sort_array(collect_list(struct(position, gene, lo, hi))) AS ranges"
        )
        return aggregate(self.ranges.filter("lo < hi"), ["drug"], ranges_expr)
