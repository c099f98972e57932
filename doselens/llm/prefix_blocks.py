"""Assign blocking keys for near-duplicate detection using prefix filtering.

Shingles are ordered by document frequency across the corpus. Two similar sets must share a shingle
in their prefixes, which consist of their rarest shingles. A shingle's block key is the minimum ID of
the documents containing it, and a document is assigned to the blocks of its prefix shingles.
Near-duplicates share those keys, so they need only one or two blocks. A document whose prefix
shingles are all unique needs none.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.functions.arrays import from_blobs, find_run_starts, splitmix64, to_blobs
from doselens.llm.batches import to_utf8_bytes
from doselens.llm.words import WHITESPACE_TABLE, Words
from doselens.session import get_parallelism

# ``n_shared`` counts shingles that also occur in other documents. ``rarity`` is the mean of 1 / document frequency.
SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, n_shared bigint, rarity double, fingerprint binary, blocks array<bigint>, "
    "text binary"
)

# One row per message between a shard and a bucket: packed tokens, document frequencies and minimum document IDs.
_MESSAGE_SCHEMA = "shard int, bucket int, tokens binary, counts binary, holders binary"
_PACKED_DTYPES = {"tokens": np.uint32, "counts": np.uint32, "holders": np.int64}
_ROW_BYTES = 64


def build_shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, shingle hash) pairs, sorted by shingle and then by document."""
    doc_indices, shingles = Words(texts, WHITESPACE_TABLE).shingles(width)
    order = np.argsort(shingles)
    doc_indices = doc_indices[order]
    shingles = shingles[order]
    repeats = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    is_tied = np.zeros(len(shingles), bool)
    is_tied[repeats] = is_tied[repeats - 1] = True
    doc_indices[is_tied] = doc_indices[is_tied][
        np.lexsort((doc_indices[is_tied], shingles[is_tied]))
    ]
    duplicates = repeats[doc_indices[repeats] == doc_indices[repeats - 1]]
    return np.delete(doc_indices, duplicates), np.delete(shingles, duplicates)


def build_blocked_sets(
    documents_df: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return one ``SET_SCHEMA`` row per document ID. The text is null for documents with no blocks.

    Documents are partitioned into shards and shingles into buckets. Each shard pre-aggregates its
    shingle counts to limit skew, so even a passage found in a third of the corpus is sent to its
    bucket only once per shard. Buckets return counts only for shingles that occur in multiple documents.
    """
    texts_df = documents_df.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    num_tasks = get_parallelism(documents_df.sparkSession)
    total_bytes = (
        texts_df.selectExpr(f"sum(length(text) + {_ROW_BYTES}L)").first()[0] or 1
    )
    num_shards = num_tasks * math.ceil(total_bytes / shard_bytes / num_tasks)
    shards_df = texts_df.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), num_shards).cast("int")
    ).repartitionById(num_tasks, "shard")

    count_shingles = partial(_count_shard_shingles, width, num_shards)
    build_rows = partial(_build_set_rows, width, num_shards, threshold)
    shard_counts_df = shards_df.groupBy("shard").applyInArrow(
        lambda shard: count_shingles(shard), _MESSAGE_SCHEMA
    )
    global_counts_df = (
        shard_counts_df.repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_shingle_counts, _MESSAGE_SCHEMA)
    )
    cogrouped = shards_df.groupBy("shard").cogroup(
        global_counts_df.repartitionById(num_tasks, "shard").groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda shard, global_counts: build_rows(shard, global_counts), SET_SCHEMA
    )


def _count_shard_shingles(width: int, buckets: int, shard: pa.Table) -> pa.Table:
    shard = _deduplicate_by_id(shard)
    doc_indices, shingles = build_shingle_sets(shard["text"].to_pylist(), width)
    keys = _keys(shingles, buckets)
    starts = find_run_starts(keys)
    keys = keys[starts]
    counts = np.diff(starts, append=len(doc_indices))
    min_doc_indices = np.minimum.reduceat(doc_indices, starts)
    # Sort by document within each bucket so that the repeated IDs and counts compress well.
    order = np.argsort((keys >> 32) * len(shard) + min_doc_indices)
    shard_ids = np.full(len(keys), shard["shard"][0].as_py())
    doc_ids = shard["doc_id"].to_numpy()
    return _pack_messages(
        shard_ids,
        keys[order] >> 32,
        tokens=keys[order],
        counts=counts[order],
        holders=doc_ids[min_doc_indices[order]],
    )


def _aggregate_shingle_counts(reports: pa.Table) -> pa.Table:
    shards, buckets, tokens, counts, min_doc_ids = _unpack_messages(reports)
    order = np.argsort(tokens)
    starts = find_run_starts(tokens[order])
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(order))
    )
    totals = np.add.reduceat(counts[order], starts, dtype=np.int64).clip(
        max=np.iinfo(counts.dtype).max
    )
    global_min_ids = np.minimum.reduceat(min_doc_ids[order], starts)
    shared = np.flatnonzero(totals[group_ids] > 1)
    shared_groups = group_ids[shared]
    return _pack_messages(
        shards[shared],
        buckets[shared],
        tokens=tokens[shared],
        counts=totals[shared_groups],
        holders=global_min_ids[shared_groups],
    )


def _build_set_rows(
    width: int, buckets: int, threshold: Fraction, shard: pa.Table, answers: pa.Table
) -> pa.Table:
    shard = _deduplicate_by_id(shard)
    doc_indices, shingles = build_shingle_sets(shard["text"].to_pylist(), width)
    set_sizes = np.bincount(doc_indices, minlength=len(shard))
    fingerprints = np.zeros((len(shard), 2), np.uint64)
    np.add.at(fingerprints[:, 0], doc_indices, splitmix64(shingles))
    np.add.at(fingerprints[:, 1], doc_indices, splitmix64(~shingles))

    doc_indices, counts, min_doc_ids = _lookup_shared_shingles(
        doc_indices, _keys(shingles, buckets), answers
    )
    member_indices, blocks = _assign_prefix_blocks(
        doc_indices, min_doc_ids, set_sizes, threshold
    )
    n_blocks = np.bincount(member_indices, minlength=len(shard))
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": set_sizes,
            "n_shared": np.bincount(doc_indices, minlength=len(shard)),
            "rarity": 1
            - np.bincount(doc_indices, 1 - 1 / counts, len(shard))
            / np.maximum(set_sizes, 1),
            "fingerprint": to_blobs(
                fingerprints.ravel(), 2 * np.arange(len(shard) + 1)
            ),
            "blocks": pa.ListArray.from_arrays(
                np.cumsum([0, *n_blocks], dtype=np.int32), blocks
            ),
            "text": pc.if_else(n_blocks > 0, shard["text"], None),
        }
    )


def _lookup_shared_shingles(
    doc_indices: np.ndarray, keys: np.ndarray, answers: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the document index, document frequency and minimum document ID of each shared shingle.

    Results are sorted by document, then by ascending frequency.
    """
    _, buckets, tokens, counts, min_doc_ids = _unpack_messages(answers)
    matches = pc.index_in(keys, pa.array(buckets.astype(np.int64) << 32 | tokens))
    match_indices = matches.drop_null().to_numpy()
    doc_indices = doc_indices[matches.is_valid().to_numpy(zero_copy_only=False)]
    order = np.lexsort((min_doc_ids[match_indices], counts[match_indices], doc_indices))
    return (
        doc_indices[order],
        counts[match_indices[order]],
        min_doc_ids[match_indices[order]],
    )


def _assign_prefix_blocks(
    doc_indices: np.ndarray,
    min_doc_ids: np.ndarray,
    set_sizes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, block key) pairs, sorted by document.

    Shared shingles sort after a document's unique ones, so positions are counted from the end of its set.
    """
    remaining = np.cumsum(np.bincount(doc_indices, minlength=len(set_sizes)))[
        doc_indices
    ] - np.arange(len(doc_indices))
    in_prefix = (
        remaining * threshold.denominator
        >= set_sizes[doc_indices] * threshold.numerator
    )
    pairs = pa.table(
        {"member": doc_indices[in_prefix], "block": min_doc_ids[in_prefix]}
    )
    distinct_pairs = (
        pairs.group_by(["member", "block"], use_threads=False)
        .aggregate([])
        .sort_by("member")
    )
    return distinct_pairs["member"].to_numpy(), distinct_pairs["block"].to_numpy()


def _deduplicate_by_id(shard: pa.Table) -> pa.Table:
    sorted_shard = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
    return sorted_shard.take(find_run_starts(sorted_shard["doc_id"].to_numpy()))


def _keys(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to order-preserving keys, with the bucket in the high 32 bits and a token in the low 32.

    Collisions only overestimate a shingle's frequency, which can add a block but never drops one.
    """
    return (shingles // np.uint64(-(-(1 << 32) // buckets))).astype(np.int64)


def _pack_messages(
    shards: np.ndarray, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack each run of consecutive entries with the same shard and bucket into one row."""
    starts = find_run_starts(shards.astype(np.int64) << 32 | buckets)
    offsets = np.append(starts, len(shards))
    blobs = {
        name: to_blobs(columns[name].astype(dtype), offsets)
        for name, dtype in _PACKED_DTYPES.items()
    }
    return pa.table(
        {
            "shard": shards[starts].astype(np.int32),
            "bucket": buckets[starts].astype(np.int32),
            **blobs,
        }
    )


def _unpack_messages(messages: pa.Table) -> list[np.ndarray]:
    """Unpack messages into per-entry arrays of shard, bucket, token, count and minimum document ID."""
    entry_counts = (
        pc.binary_length(messages["tokens"]).to_numpy()
        // np.dtype(_PACKED_DTYPES["tokens"]).itemsize
    )
    partition_keys = (
        np.repeat(messages[name].to_numpy(), entry_counts)
        for name in ("shard", "bucket")
    )
    return [
        *partition_keys,
        *(from_blobs(messages[name], dtype) for name, dtype in _PACKED_DTYPES.items()),
    ]
