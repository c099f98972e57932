"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve every input column, regardless of its name. Every stage reads the full text, and returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from doselens.llm.decontamination import BenchmarkOverlap
from doselens.llm.jaccard_join import drop_near_duplicates
from doselens.llm.jobs import (
    TOXICITY_THRESHOLD,
    read_corpus_table,
    build_standard_mix,
    fit_toxicity_model,
)
from doselens.llm.packing import pack_sequences
from doselens.llm.vocabulary import Vocabulary
from doselens.sources.output import job_output


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    Each row is classified by its text only. Rows with null or empty text are kept.
    """
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Texts with no words never count as duplicates. One row is kept per id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark in ``sf_dir``.

    Each row is checked by its text only. Rows with null or empty text are kept.
    """
    return BenchmarkOverlap(docs, read_corpus_table(spark, sf_dir, "benchmark")).clean()


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target proportion of each source. A document sampled twice appears twice.

    Texts with no words are never sampled, duplicate rows count once, and null is treated as a separate source.
    """
    return build_standard_mix(docs).documents()


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the sampled documents and pack them into fixed-length sequences.

    Every row is packed, including duplicates, and a long text spans multiple sequences.
    """
    return pack_sequences(docs, Vocabulary.load())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet and read by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with job_output(spark, output, "corpus_pipeline") as out:
        for name, stage_fn in STAGES:
            docs = out.stored(name, stage_fn(spark, docs, sf_dir))
    return docs
