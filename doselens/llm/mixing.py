"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's cumulative word count divided by the source's target. Ordering by finish time keeps the
sources in proportion throughout the mix. All running totals are computed over range partitions, so
neither a dominant source nor the whole mix ends up in a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, broadcast_if_small, stage
from doselens.operators.ordering import range_partitioned_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]


class SourceMix:
    """A weighted sample of ``budget`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence is instead assigned
    round-robin to the sources, in code point order with the null source last. The budget is split by
    weight, and any shortfall in one source is redistributed to the others.

    Null is treated as a separate source. Documents without words, such as null texts, are never
    sampled. Rows with the same id, source and text count as one document, and the id may be null. The
    mix is deterministic for a given seed, regardless of row order.

    Attributes:
        sizes: The ``document`` key, ``source`` and ``size`` in words of every document.
        sources: Each ``source`` with its ``source_size``, ``weight`` and ``target`` in words.
        schedule: One row per sample: its zero-based ``position``, ``document``, ``epoch`` and ``size``.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or not all(0 <= value < math.inf for value in (*weight_values, budget))
            or max_epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that are not negative, and at least one epoch"
            )
        self._documents = documents
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
        source_key = F.struct(
            F.isnull("source").alias("is_null"), F.col("source").alias("name")
        )
        sizes = documents.select(
            _row_identity().alias("document"),
            source_key.alias("source"),
            word_count.alias("size"),
        )
        self.sizes = stage(sizes.distinct())

        source_sizes = stage(
            aggregate(self.sizes, ["source"], "sum(size) AS source_size")
        )
        word_budget = budget * (source_sizes.agg(F.sum("source_size")).first()[0] or 0)
        self.sources = stage(
            _with_targets(_with_weights(source_sizes, weights), word_budget, max_epochs)
        )
        self.schedule = self._served(word_budget, max_epochs, seed)

    def usage(self) -> DataFrame:
        """Return each document's doc_id, size, source_size, source target, sampled words (``taken``) and source."""
        sampled_words = aggregate(self.schedule, ["document"], "sum(size) AS taken")
        joined = self.sizes.join(broadcast_if_small(self.sources), "source").join(
            sampled_words, "document", "left"
        )
        return joined.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source.name AS source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all their columns in schedule order, including repeats."""
        keyed_rows = self._documents.select(
            _row_identity().alias("document"), F.struct("*").alias("row")
        )
        dedup_window = Window.partitionBy("document").orderBy("document")
        deduplicated = keyed_rows.withColumn(
            "copy", F.row_number().over(dedup_window)
        ).filter("copy = 1")
        return (
            deduplicated.join(self.schedule, "document")
            .orderBy("position")
            .select("row.*")
        )

    def _served(self, word_budget: float, max_epochs: int, seed: int) -> DataFrame:
        """Build the sampling schedule. The last document may exceed the budget by less than half its size."""
        candidates = self.sizes.filter("size > 0").withColumn(
            "epoch", F.expr(f"explode(sequence(1, {max_epochs}))")
        )
        randomized = candidates.withColumn(
            "draw", F.xxhash64(F.lit(seed), "epoch", "document")
        )
        queues = range_partitioned_totals(
            randomized, ["source"], ["epoch", "draw", "document"], {"queued": "size"}
        )
        finish_times = (
            queues.join(broadcast_if_small(self.sources), "source")
            .filter("target > 0")
            .selectExpr(
                "document", "epoch", "draw", "size", "cum_queued / target AS finish"
            )
        )
        scheduled = range_partitioned_totals(
            finish_times,
            [],
            ["finish", "draw", "document"],
            {"words": "size", "draws": "1"},
        )
        within_budget = scheduled.filter(
            F.col("cum_words") - F.col("size") / 2 < word_budget
        )
        return within_budget.selectExpr(
            "cum_draws - 1 AS position", "document", "epoch", "size"
        )


def _row_identity() -> Column:
    return F.struct(
        "doc_id",
        F.xxhash64("source").alias("source_hash"),
        F.xxhash64("text").alias("text_hash"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("source.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("cum_sources") - 1) % len(weights)).cast("int")
    ]
    return range_partitioned_totals(sources, [], ["source"], {"sources": "1"}).select(
        *sources.columns, round_robin_weight.alias("weight")
    )


def _with_targets(sources: DataFrame, word_budget: float, max_epochs: int) -> DataFrame:
    """Add each source's target by water-filling: its weight times a common level, capped at its supply.

    Sources are exhausted in order of supply / weight. Each source gives a candidate level by assuming
    that all earlier sources are exhausted, and the true level is the maximum of these candidates.
    """
    with_supply = sources.withColumn("supply", F.col("source_size") * max_epochs)
    exhaustion_levels = with_supply.filter("weight > 0").withColumn(
        "dry_at", F.expr("supply / weight")
    )
    # Sum the weights as decimals so the total does not depend on summation order.
    totals = range_partitioned_totals(
        exhaustion_levels,
        [],
        ["dry_at", "source"],
        {"supply": "supply", "weight": "weight::decimal(28, 15)"},
    )
    remaining_budget = F.lit(word_budget) - F.expr("cum_supply - supply")
    level = (
        totals.agg(
            F.max(
                remaining_budget / F.expr("double(total_weight - cum_weight) + weight")
            )
        ).first()[0]
        or 0.0
    )
    return with_supply.select(
        *sources.columns, F.least("supply", F.col("weight") * level).alias("target")
    )
