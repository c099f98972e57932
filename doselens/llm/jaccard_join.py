"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Spark counts the shingles, deduplicates identical sets and groups candidate matches into blocks.
Blocks are split into tiles that fit in a task, and a T-occurrence search finds the similar pairs in each.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doselens.llm.batches import to_utf8_bytes
from doselens.llm.components import connected_components
from doselens.llm.divide_skip import InvertedIndex
from doselens.llm.keys import with_salted_aggregates
from doselens.llm.prefix_blocks import build_blocked_sets, build_shingle_sets
from doselens.operators.blocks import Kernel, apply_kernel
from doselens.operators.frames import aggregate, broadcast_if_small, stage
from doselens.session import get_parallelism

TASK_BYTES = 6 << 20

# Per-document overhead added to the text size. It bounds the number of pairs per tile even for very short texts.
_MEMBER_BYTES = 2048

# A block with more members than this is split across tasks, even if it would fit in one.
_LARGE_BLOCK_SIZE = 64


class JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash.
    A text shorter than ``width`` words forms one shingle. A null or blank text has none and matches nothing.
    Rows with the same id are deduplicated by keeping the lexicographically greatest text; rows with a null
    id are dropped. Other columns are ignored. A task holds about ``task_bytes`` of text at a time.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        task_bytes: int = TASK_BYTES,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10_000)
        self._index = partial(_index, width, threshold_ratio)
        self._tile_bytes = task_bytes
        self._sets = stage(
            build_blocked_sets(documents, width, threshold_ratio, task_bytes)
        )

        weighted = self._sets.withColumn(
            "weight", F.expr(f"length(text) + {_MEMBER_BYTES}L")
        ).drop("text")
        candidates = weighted.filter("size(blocks) > 0")
        self._classes = stage(
            with_salted_aggregates(
                candidates, "fingerprint", "doc_id", class_id=(F.min, "doc_id")
            )
        )
        self._members = stage(
            _build_block_members(
                self._classes.filter("doc_id = class_id"), threshold_ratio, task_bytes
            )
        )

    def classes(self) -> DataFrame:
        """Return each doc_id with ``n_shingles`` and ``class_id``, the smallest id with the same non-empty shingle set."""
        return self._labelled(self._classes.select("doc_id", "class_id"), "class_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of classes: ``class_id``, the larger ``other_id`` and their ``jaccard`` similarity."""
        tiles = self._paired_tiles(
            self._members.selectExpr("*", "true AS asks", "block_weight AS asked")
        )
        schema = "class_id bigint, other_id bigint, jaccard double"
        return self._search(
            tiles, partial(_find_similar_pairs, self._index), schema
        ).distinct()

    def components(self) -> DataFrame:
        """Return each doc_id with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        A large block is first hash-partitioned into tiles twice, which connects most of a near-duplicate
        cluster. Only members outside the block's largest component are then compared with all others, so
        such a cluster takes linear time and no match is missed.
        """
        duplicate_edges = self._classes.select("doc_id", "class_id")
        roots = connected_components(
            duplicate_edges.union(self._merges(self._dealt_tiles()))
        )
        large_block_members = self._members.filter("tiles > 1")
        if not large_block_members.isEmpty():
            merge_edges = stage(
                self._merges(
                    self._paired_tiles(_mark_probe_members(large_block_members, roots))
                )
            )
            if not merge_edges.isEmpty():
                roots = connected_components(roots.union(merge_edges))
        return self._labelled(roots.toDF("doc_id", "component_id"), "component_id")

    def _labelled(self, labels: DataFrame, label_col: str) -> DataFrame:
        joined = self._sets.select("doc_id", "n_shingles").join(
            labels, "doc_id", "left"
        )
        return joined.withColumn(label_col, F.coalesce(label_col, "doc_id"))

    def _dealt_tiles(self) -> DataFrame:
        """Assign one tile per small block. Hash-partition large blocks twice, replicating the hub to every tile."""
        replicated = self._members.withColumn(
            "deal", F.expr("explode(sequence(1, least(tiles, 2)))")
        )
        buckets_sql = "if(is_hub, sequence(0, tiles - 1), array(pmod(xxhash64(deal, doc_id), tiles)))"
        return replicated.selectExpr(
            "*", f"explode({buckets_sql}) AS place"
        ).withColumn("tile", F.expr("deal * tiles + place"))

    def _paired_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles from pairs of chunks, so that each probe member shares a tile with every member of its block.

        ``asks`` flags the probe members and ``asked`` is their total weight per block. Chunks are sized to give
        each task about one tile, with bounds so that they are neither tiny nor too large for a task.
        """
        target_weight_sql = f"sqrt(double(asked) * block_weight / {get_parallelism(members.sparkSession)})"
        chunk_weight_sql = f"least(greatest({target_weight_sql}, block_weight / tiles), {self._tile_bytes / 2}D)"
        chunked = (
            members.withColumn("askers", F.expr(f"ceil(asked / {chunk_weight_sql})"))
            .withColumn(
                "chunks",
                F.expr(f"askers + ceil((block_weight - asked) / {chunk_weight_sql})"),
            )
            .withColumn("draw", F.xxhash64("doc_id"))
            .withColumn(
                "chunk",
                F.expr(
                    "if(asks, pmod(draw, askers), askers + pmod(draw, chunks - askers))"
                ),
            )
            .withColumn(
                "partner", F.expr("explode(sequence(0, if(asks, chunks, askers) - 1))")
            )
        )
        return chunked.withColumn(
            "tile", F.expr("least(chunk, partner) * chunks + greatest(chunk, partner)")
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        return self._search(
            tiles, partial(_merge_groups, self._index), "group bigint, merged bigint"
        )

    def _search(self, tiles: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
        """Join tiles to their texts and run a kernel on each. A block's tiles go to consecutive partitions."""
        texts = self._sets.filter("text IS NOT NULL").select("doc_id", "text")
        n_partitions = get_parallelism(tiles.sparkSession)
        partition_id_sql = f"int(pmod(hash(block) + tile, {n_partitions})) AS task"
        joined = tiles.selectExpr(
            partition_id_sql, "block", "tile", "doc_id", "group"
        ).join(texts, "doc_id")
        keys = ["task", "block", "tile"]
        return apply_kernel(
            joined.repartitionById(n_partitions, "task"),
            keys,
            kernel,
            schema,
            partitioned=True,
        ).drop(*keys)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep only the row with the smallest id in each ``JaccardJoin`` component, preserving all columns."""
    duplicate_ids = (
        JaccardJoin(documents, width, threshold)
        .components()
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = documents.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(
        broadcast_if_small(stage(duplicate_ids)), "doc_id", "left_anti"
    )
    if not rows.groupBy("doc_id").count().filter("count > 1").isEmpty():
        text_desc_window = Window.partitionBy("doc_id").orderBy(
            to_utf8_bytes("row.text").desc()
        )
        deduplicated = deduplicated.withColumn(
            "place", F.row_number().over(text_desc_window)
        ).filter("place = 1")
    return deduplicated.select("row.*")


def _build_block_members(
    classes: DataFrame, threshold: Fraction, tile_bytes: int
) -> DataFrame:
    """Explode classes into their blocks, pruning those with too few shared shingles to match even the smallest set.

    A block's hub is its member with the lowest rarity, such as the original of many variants.
    """
    members = classes.selectExpr(
        *("doc_id", "n_shingles", "n_shared", "weight", "1 AS one"),
        "struct(rarity, doc_id) AS oddity",
        "explode(blocks) AS block",
    )
    with_block_stats = with_salted_aggregates(
        members,
        "block",
        "doc_id",
        block_weight=(F.sum, "weight"),
        block_size=(F.sum, "one"),
        smallest=(F.min, "n_shingles"),
        hub=(F.min, "oddity"),
    )
    min_overlap_ratio = threshold / (1 + threshold)
    overlap_filter = f"n_shared * {min_overlap_ratio.denominator} >= (n_shingles + smallest) * {min_overlap_ratio.numerator}"
    return with_block_stats.filter(f"block_size > 1 AND {overlap_filter}").selectExpr(
        *("block", "block_weight", "doc_id", "weight"),
        "doc_id AS group",
        "doc_id = hub.doc_id AS is_hub",
        f"ceil(greatest(block_weight / {tile_bytes}, block_size / {_LARGE_BLOCK_SIZE})) AS tiles",
    )


def _mark_probe_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep blocks that span several components and flag members outside the largest (by weight) as probes.

    The join is salted to avoid skew.
    """
    with_roots = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    grouped = with_roots.withColumns(
        {
            "group": F.coalesce("root", "doc_id"),
            "salt": F.pmod(F.xxhash64("doc_id"), "tiles"),
        }
    )
    group_weights = aggregate(
        grouped, ["block", "tiles", "group"], "sum(weight) AS weight"
    )
    agg_exprs = (
        "max_by(group, struct(weight, group)) AS heaviest",
        "sum(weight) - max(weight) AS asked",
    )
    multi_component_blocks = aggregate(
        group_weights, ["block", "tiles"], *agg_exprs
    ).filter("asked > 0")
    salted = multi_component_blocks.selectExpr(
        "block", "heaviest", "asked", "explode(sequence(0, tiles - 1)) AS salt"
    )
    return grouped.join(salted, ["block", "salt"]).withColumn(
        "asks", F.expr("group != heaviest")
    )


def _index(width: int, threshold: Fraction, tile: pa.Table) -> InvertedIndex:
    return InvertedIndex(
        *build_shingle_sets(tile["text"].to_pylist(), width), len(tile), threshold
    )


def _merge_groups(index: partial, tile: pa.Table) -> dict:
    groups = tile["group"].to_numpy()
    merged = index(tile).merged(groups)
    return {"group": groups[merged != groups], "merged": merged[merged != groups]}


def _find_similar_pairs(index: partial, tile: pa.Table) -> dict | None:
    tile = tile.sort_by("doc_id")
    if not (pairs := list(index(tile).links())):
        return None
    left, right, jaccard = map(np.array, zip(*pairs, strict=True))
    return {
        "class_id": tile["doc_id"].take(left),
        "other_id": tile["doc_id"].take(right),
        "jaccard": jaccard,
    }
