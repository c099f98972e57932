"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only DataFrame operations.

A benchmark window is a set of shingles with their offsets. A passage that contains the required
fraction of them must contain at least one of the window's rarest shingles, called its prefix. Only the
prefixes are therefore joined to the corpus, and only the resulting candidate passages are extracted and verified.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doselens.llm.keys import row_key
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    fits_one_task,
    stage,
)

# Matches runs of letters, digits and non-ASCII characters. Assumes that A-Z has been lowercased.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


class BenchmarkOverlap:
    """Find where documents overlap with word windows from a benchmark's (item_id, text) rows.

    A window is ``window_words`` consecutive words of an item. A shorter item forms one window, and an
    item without words forms none. A passage matches a window if at least the ``containment`` fraction of the
    window's shingles, of ``shingle_words`` words each, appear at the same offsets. A value of 1 requires the
    same words in the same order; lower values also match passages with substituted words.

    Null text is treated as empty. Each row is evaluated on its own text, even if its id is null or duplicated.
    Duplicate items count once. An item with a null id still produces matches but is omitted from ``item_ids``.

    Attributes:
        occurrences: The ``row``, zero-based word offset (``start``), ``length`` and ``window`` of each match.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window_words: int = 10,
        shingle_words: int = 4,
        containment: float = 1.0,
    ):
        if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
            raise ValueError(
                "windows and shingles need a word, and containment must be above 0 and at most 1"
            )
        self._documents = documents
        self._texts = documents.select(row_key().alias("row"), _words().alias("words"))
        self._items = stage(_build_item_windows(benchmark, window_words))
        windows_df = stage(
            self._items.select("window")
            .distinct()
            .selectExpr(
                "window", "xxhash64(window) AS window_hash", "size(window) AS length"
            )
            .withColumn("width", F.least("length", F.lit(shingle_words)))
            .withColumn("n_shingles", F.expr("length - width + 1"))
            .withColumn("needed", F.ceil(F.round(F.col("n_shingles") * containment, 9)))
        )
        shingle_match_sql = "i -> slice(passage, i, width) = slice(window, i, width)"
        verified_df = (
            self._candidates(windows_df)
            .join(windows_df, "window_hash")
            .filter(
                f"size(passage) = length AND size(filter(sequence(1, n_shingles), {shingle_match_sql})) >= needed"
            )
        )
        self.occurrences = stage(verified_df.select("row", "start", "length", "window"))

    def report(self) -> DataFrame:
        """Return each row's doc_id, ``n_words``, matched word count ``n_hit``, ``spans`` (start, end) and ``item_ids``."""
        by_position = Window.partitionBy("row").orderBy("start", "end")
        max_previous_end = F.max("end").over(
            by_position.rowsBetween(Window.unboundedPreceding, -1)
        )
        intervals_df = (
            self.occurrences.selectExpr("row", "start", "start + length AS end")
            .withColumn(
                "opens", F.coalesce(F.col("start") > max_previous_end, F.lit(True))
            )
            .withColumn("span", F.count_if("opens").over(by_position))
        )
        spans_df = aggregate(
            intervals_df, ["row", "span"], "min(start) AS start", "max(end) AS end"
        )
        collect_spans_sql = "sort_array(collect_list(struct(start, end))) AS spans"
        hits_df = aggregate(
            spans_df, ["row"], "sum(end - start) AS n_hit", collect_spans_sql
        )
        matched_items_df = (
            self.occurrences.select("row", "window")
            .distinct()
            .join(self._items, "window")
        )
        item_ids_df = aggregate(
            matched_items_df, ["row"], "sort_array(collect_set(item_id)) AS item_ids"
        )
        word_counts_df = self._texts.selectExpr("row", "bigint(size(words)) AS n_words")
        return word_counts_df.join(
            hits_df.join(item_ids_df, "row"), "row", "left"
        ).selectExpr(
            "row.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )

    def clean(self) -> DataFrame:
        """Return the documents that match no benchmark window, with all their original columns."""
        contaminated_df = stage(self.occurrences.select("row").distinct())
        keyed_df = self._documents.select(
            row_key().alias("row"), F.struct("*").alias("columns")
        )
        return keyed_df.join(
            broadcast_if_small(contaminated_df), "row", "left_anti"
        ).select("columns.*")

    def _candidates(self, windows_df: DataFrame) -> DataFrame:
        """Return the window-sized passages that contain a prefix shingle at its offset and fit within their text.

        If the prefix index is small enough to broadcast, passages are extracted during the scan. Otherwise
        only hashes are shuffled for the join, and the words are joined back afterwards.
        """
        widths = [
            row.width for row in windows_df.select("width").distinct().collect()
        ] or [1]
        shingles_df = _build_corpus_shingles(self._texts, widths)
        prefixes_df = stage(_select_prefix_shingles(windows_df, shingles_df))
        if fits_one_task(prefixes_df):
            matches_df = shingles_df.join(F.broadcast(prefixes_df), "shingle")
        else:
            matches_df = (
                shingles_df.drop("words")
                .join(prefixes_df, "shingle")
                .join(self._texts, "row")
            )
        in_bounds_df = matches_df.filter(
            "position >= offset AND position - offset + length <= size(words)"
        )
        return in_bounds_df.selectExpr(
            "row",
            "window_hash",
            "position - offset AS start",
            "slice(words, position - offset + 1, length) AS passage",
        ).distinct()


def _words() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items_df = benchmark.select("item_id", _words().alias("words")).filter(
        "size(words) > 0"
    )
    starts_sql = (
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first"
    )
    windows_df = items_df.selectExpr("*", starts_sql).selectExpr(
        "item_id", f"slice(words, first, {window_words}) AS window"
    )
    return windows_df.distinct()


def _build_corpus_shingles(texts_df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Hash the shingle of each width at every position. xxhash64 gives the same hash for separate words and an array."""
    positions_df = texts_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    ).drop("word")
    hashes = [
        F.xxhash64(
            *(F.get("words", F.col("position") + shift) for shift in range(width))
        )
        for width in widths
    ]
    return positions_df.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    )


def _select_prefix_shingles(
    windows_df: DataFrame, corpus_shingles_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, taking one more than the allowed mismatches."""
    window_shingles_df = windows_df.selectExpr(
        "*", "explode(sequence(0, n_shingles - 1)) AS offset"
    ).withColumn("shingle", F.expr("xxhash64(slice(window, offset + 1, width))"))
    vocabulary_df = stage(
        aggregate(window_shingles_df, ["shingle"], "count(*) AS in_benchmark")
    )
    matched_df = corpus_shingles_df.select("shingle").join(
        broadcast_if_small(vocabulary_df), "shingle", "left_semi"
    )
    frequencies_df = vocabulary_df.join(
        aggregate(matched_df, ["shingle"], "count(*) AS in_corpus"), "shingle", "left"
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("in_corpus"), "in_benchmark", "offset"
    )
    ranked_df = window_shingles_df.join(frequencies_df, "shingle").withColumn(
        "place", F.row_number().over(rarest_first)
    )
    prefixes_df = ranked_df.filter(
        "place <= n_shingles - needed + 1 AND in_corpus IS NOT NULL"
    )
    return prefixes_df.select("shingle", "offset", "length", "window_hash")
