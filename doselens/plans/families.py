"""Jobs that report on drug families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.functions.text import extract_drug_name
from doselens.operators.distributions import compute_box_plots
from doselens.operators.families import declared_drugs, family_links
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    stage,
    cross_join_catalogue,
)
from doselens.operators.responses import filter_valid_responses
from doselens.sources.output import job_output
from doselens.sources.tables import read_table


def drug_family_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's families as a comma-separated string, for reports."""
    drug_families = family_links(read_table(spark, data_dir, "drug_families"))
    return aggregate(
        aggregate(drug_families, ["drug", "drug_family"], "int(count(*)) AS n_rows"),
        ["drug"],
        "array_join(sort_array(flatten(collect_list(array_repeat(drug_family, n_rows)))), ', ') AS families",
        "count(*) AS n_families",
    )


def family_drug_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a membership flag for every combination of family and well-screened drug."""
    families = read_table(spark, data_dir, "drug_families")
    drug_families = families.select(
        extract_drug_name("inhibitor").alias("drug"), "drug_family"
    )
    eligible_drugs = stage(
        declared_drugs(read_table(spark, data_dir, "drug_responses")).intersect(
            drug_families.select("drug")
        )
    )
    members = aggregate(
        drug_families.filter("drug_family IS NOT NULL"),
        ["drug_family"],
        "collect_set(drug) AS members",
    )
    return cross_join_catalogue(members, eligible_drugs, "drugs").selectExpr(
        "drug_family", "drug", "array_contains(members, drug) AS in_family"
    )


def family_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-screened drugs shared by each family pair. The self-join on drug omits disjoint pairs."""
    eligible_drugs = declared_drugs(
        read_table(spark, data_dir, "drug_responses")
    ).distinct()
    members = stage(
        family_links(read_table(spark, data_dir, "drug_families"))
        .distinct()
        .join(eligible_drugs, "drug")
    )
    members_with_size = members.join(
        aggregate(members, ["drug_family"], "count(*) AS n"), "drug_family"
    )
    left, right = (
        members_with_size.selectExpr(
            "drug", f"drug_family AS family_{side}", f"n AS n_{side}"
        )
        for side in "ab"
    )
    return aggregate(
        left.join(right, "drug").filter("family_a < family_b"),
        ["family_a", "family_b", "n_a", "n_b"],
        "count(*) AS n_shared",
        "array_join(sort_array(collect_list(drug)), ',') AS shared_drugs",
    )


def family_response_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """Compute box-plot statistics of ``auc`` per family and inhibitor, optionally filtered to one ``family``."""
    inhibitor_families = (
        read_table(spark, data_dir, "drug_families").dropna().distinct()
    )
    if family is not None:
        inhibitor_families = inhibitor_families.filter(F.col("drug_family") == family)
    inhibitor_families = stage(inhibitor_families)
    valid_responses = filter_valid_responses(
        read_table(spark, data_dir, "drug_responses")
    )
    measurements = valid_responses.join(
        broadcast_if_small(inhibitor_families), "inhibitor", "left_semi"
    )
    with job_output(spark, output, "family_response_report") as out:
        extract = measurements.select("inhibitor", "row_id", "lab_id", "ic50", "auc")
        out.tsv("measurements", extract, by=["inhibitor"], order=["row_id"])
        box_stats = compute_box_plots(measurements, ["inhibitor"], "auc")
        report = stage(
            box_stats.join(inhibitor_families, "inhibitor").select(
                "drug_family", *box_stats.columns
            )
        )
        out.tsv("report", report, by=["drug_family"], order=["inhibitor"])
    return report
