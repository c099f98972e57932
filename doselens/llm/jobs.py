"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.llm.decontamination import BenchmarkOverlap
from doselens.llm.html_extraction import ContentModel
from doselens.llm.jaccard_join import JaccardJoin
from doselens.llm.license_scan import LicenseClassifier
from doselens.llm.line_dedup import drop_repeated_lines
from doselens.llm.mixing import SourceMix
from doselens.llm.packing import pack_sequences, write_sequences
from doselens.llm.token_counts import count_tokens
from doselens.llm.toxicity import ToxicityModel
from doselens.llm.vector_search import find_nearest_neighbours
from doselens.llm.vocabulary import Vocabulary
from doselens.sources.output import job_output

TOXICITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
QUERY_ID_INTERVAL = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or embeddings."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout split, the third of documents whose labels must not be used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity tagger on the labelled documents outside the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs."""
    return SourceMix(documents, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = drop_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).components()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic spans and whether its label was held out."""
    scored = fit_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as packed sequences of token ids, and return what was written."""
    sequences = pack_sequences(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer)
    )
    with job_output(spark, output, "packed_sequences") as out:
        return write_sequences(sequences, out.path("sequences"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = ContentModel.for_crawl(pages).extract(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0), vectors, k=5
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence family and the paragraphs that state it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return LicenseClassifier.for_corpus(documents).scan(documents)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarise the matched items."""
    overlap = BenchmarkOverlap(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return overlap.report().selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
