"""Single-machine reference implementations used to verify the corpus operators."""

import html
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np

WHITESPACE = " \t\n\v\f\r"
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text):
    return re.findall(f"[^{WHITESPACE}]+", ascii_lower(text))


def remove_duplicate_lines(rows):
    """Deduplicate lines across documents, yielding (doc_id, text, n_lines, n_dropped) per (doc_id, text)."""
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in ascii_lower(text).split("\n"):
            if doc_id is not None and len(line.strip(WHITESPACE)) >= 10:
                doc_ids_by_line[line.strip(WHITESPACE)].add(doc_id)
    min_id_by_line = {key: min(ids) for key, ids in doc_ids_by_line.items()}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or min_id_by_line.get(ascii_lower(line).strip(WHITESPACE), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def shingle_set(text, width=5):
    words = words_of(text)
    return frozenset(
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_jaccard_pairs(shingle_sets, threshold=Fraction(3, 4)):
    """Return the Jaccard similarity of each id pair that meets the threshold, checking all pairs that share a shingle."""
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for ids, n_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(ids, 2), n_shingles))
    union_sizes = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlaps[pair] / union_size
        for pair, union_size in union_sizes.items()
        if overlaps[pair] >= threshold * union_size
    }


def components(ids, edges):
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def allocate_by_water_filling(capacities, weights, budget):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its capacity."""
    saturated = {}
    while remaining_weight := sum(
        weight for source, weight in weights.items() if source not in saturated
    ):
        level = (budget - sum(saturated.values())) / remaining_weight
        over_capacity = {
            name: capacities[name]
            for name in weights.keys() - saturated
            if weights[name] * level > capacities[name]
        }
        if not over_capacity:
            return {
                source: saturated.get(source, weight * level)
                for source, weight in weights.items()
            }
        saturated |= over_capacity
    return {source: saturated.get(source, 0) for source in weights}


def find_contamination(rows, benchmark_items, ngram_size=10):
    """Find benchmark n-gram matches, yielding (doc_id, n_words, hit positions, item ids) per (doc_id, text)."""
    tokenize = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(ascii_lower(text))
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids - {None})


def nearest(ids, vectors, query_ids, k):
    """Return the (vec_id, cosine) of each query's k nearest neighbors, excluding the query itself."""
    ids, unit_vectors = np.asarray(ids), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    neighbors = {}
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id][0]).sum(axis=1)
        ranked_rows = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ]
        neighbors[query_id] = [(ids[row], scores[row]) for row in ranked_rows[:k]]
    return neighbors


def extract_article_text(page):
    """Extract the text of a page, assuming a single article element with only a headline and paragraphs."""
    article = re.search("<article>(.*)</article>", page or "", re.DOTALL)
    blocks = re.split("</?(?:p|h1|br)>", article[1]) if article else []
    lines = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, lines))
