"""The study archive: study configurations and each run's fold predictions, hold-out predictions and gene lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.operators.families import family_links
from doselens.operators.frames import aggregate, collect_catalogue, create_local_df
from doselens.operators.ordering import with_row_position
from doselens.operators.sampling import HOLD_OUT
from doselens.sources.output import job_output, get_latest_output
from doselens.sources.results import PATH_SEGMENTS_EXPR, PREDICTION_COLUMNS
from doselens.sources.tables import RUN_KEYS, SCHEMAS, read_table

RESULT_TABLES = {"cv": "cv_results", HOLD_OUT: "holdout_results"}


@dataclass(frozen=True)
class Study:
    """Study configuration. Every (drug, selector, classifier) combination runs in each iteration, numbered from 1."""

    study_id: int
    name: str
    validation: str
    iterations: int
    drugs: Sequence[str]
    selectors: Sequence[str]
    classifiers: Sequence[str]


class Archive:
    """Reader for the archive tables in a data directory, optionally filtered by ``studies`` and ``drugs``.

    ``family`` restricts the drugs to that family's inhibitors, minus any in ``excluded``. Filters
    are pushed down to the scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        family: str | None = None,
        excluded: Sequence[str] = (),
        drugs: Sequence[str] | None = None,
        studies: Sequence[int] | None = None,
    ):
        if family is not None:
            links = family_links(
                read_table(spark, data_dir, "drug_families"), {family: excluded}
            )
            family_drugs = {
                row.drug
                for row in collect_catalogue(
                    links.filter(F.col("drug_family") == family), "drugs"
                )
            }
            drugs = sorted(
                family_drugs if drugs is None else family_drugs.intersection(drugs)
            )
        self._spark = spark
        self._data_dir = data_dir
        self._drugs = drugs
        self._studies = studies

    def table(self, name: str) -> DataFrame:
        """Read a filtered archive table. For ``studies``, the drug filter applies to each row's ``drugs`` array."""
        df = read_table(self._spark, self._data_dir, name)
        if self._studies is not None:
            df = df.filter(F.col("study_id").isin(list(self._studies)))
        if self._drugs is None:
            return df
        if name == "studies":
            return df.withColumn(
                "drugs", F.filter("drugs", lambda drug: drug.isin(list(self._drugs)))
            )
        drug_col = F.expr(
            f"get({PATH_SEGMENTS_EXPR}, 3)" if name == "roc_archive" else "drug"
        )
        return df.filter(drug_col.isin(list(self._drugs)))


def publish_study(
    study: Study, predictions: DataFrame, genes: DataFrame, root: str
) -> str:
    """Write a study's tables as a data directory that every report can read, and return its path.

    ``predictions`` and ``genes`` must have iteration, drug, selector, classifier and split_name columns.
    Republishing a study supersedes its previous version and does not affect other studies under ``root``.
    """
    spark = predictions.sparkSession
    now = datetime.now(UTC).replace(tzinfo=None)
    metadata_columns = {
        "study_id": F.lit(study.study_id).cast("long"),
        "written_at": F.lit(str(now)).cast("timestamp_ntz"),
    }
    predictions = predictions.withColumns(metadata_columns)
    genes = genes.withColumns(metadata_columns)
    array_fields = map(list, (study.drugs, study.selectors, study.classifiers))
    study_row = (
        study.study_id,
        study.name,
        study.validation,
        study.iterations,
        *array_fields,
        now,
    )
    holdout = with_row_position(
        predictions.filter(F.col("split_name") == HOLD_OUT), RUN_KEYS, ["lab_id"]
    )
    holdout_lines = holdout.withColumn("line_no", F.expr("int(position + 1)"))
    tables = {
        "studies": create_local_df(spark, [study_row], SCHEMAS["studies"]),
        "cv_results": _serialize_folds(
            predictions.filter(F.col("split_name") != HOLD_OUT)
        ),
        "holdout_results": holdout_lines.select(
            *RUN_KEYS, "line_no", "lab_id", *PREDICTION_COLUMNS, "written_at"
        ),
        "selected_genes": genes.select(*RUN_KEYS, "split_name", "gene", "written_at"),
    }
    with job_output(spark, root, f"study-{study.study_id}") as out:
        for name, df in tables.items():
            out.parquet(f"{name}.parquet", df)
    return out.folder


def get_published_path(spark: SparkSession, root: str, study_ids: Sequence[int]) -> str:
    """Return a glob pattern matching the latest published data directory of each given study."""
    study_dirs = (
        get_latest_output(spark, root, f"study-{study_id}").removeprefix(f"{root}/")
        for study_id in study_ids
    )
    return f"{root}/{{{','.join(study_dirs)}}}"


def _serialize_folds(predictions: DataFrame) -> DataFrame:
    """Convert predictions to the archive format: one row per fold, with lists serialized as strings."""
    items_expr = f"sort_array(collect_list(struct(lab_id, {', '.join(PREDICTION_COLUMNS)}))) AS items"
    return aggregate(
        predictions, [*RUN_KEYS, "split_name", "written_at"], items_expr
    ).selectExpr(
        *RUN_KEYS,
        "int(split_name) AS fold",
        """concat("['", array_join(items.lab_id, "', '"), "']") AS samples""",
        *(f"string(items.{name}) AS {name}" for name in PREDICTION_COLUMNS),
        "written_at",
    )
