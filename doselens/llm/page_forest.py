"""Array representation of the DOM nodes of many pages, with feature extraction for the content model."""

import math
from collections.abc import Sequence

import numpy as np

from doselens.llm.dom import BLOCK_TAGS, TEXT_TAG, Hint, Page

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate([TEXT_TAG, *BLOCK_TAGS])}
_BOILERPLATE_TAGS = "nav aside header footer form dialog menu"
_PROSE_TAGS = "p h1 h2 h3 h4 h5 h6 pre blockquote"

# Multiplier on a text's prose score, applied to link text and once per ancestor marked as boilerplate.
_DISCOUNT = 0.02

# An h1 of at most this length that does not match the title is assumed to be the site name.
_SITE_NAME_CHARS = 20

# Each entry defines one feature per node: the feature cross of the listed traits.
_FEATURES = (
    ("tag",),
    ("parent_tag",),
    ("hint",),
    ("kind", "length"),
    ("kind", "links"),
    ("kind", "share"),
    ("blocks",),
    ("kind", "to_core", "to_story"),
    ("kind", "is_aside", "in_article", "has_article"),
    ("has_h1", "to_story"),
    ("is_twin", "to_core"),
    ("to_core", "links", "in_paragraphs"),
    ("to_core", "parent_to_core"),
)


class PageForest:
    """The DOM trees of a batch of pages, stored as arrays with one entry per node. Root nodes have parent -1.

    Attributes:
        levels: The node indices at each depth.
        marks: The number of elements among a node and its ancestors marked as boilerplate by tag or name.
        share: A node's fraction of its page's prose, meaning text outside links and marked boilerplate.
    """

    def __init__(self, pages: Sequence[Page]):
        nodes = (node for page in pages for node in page.nodes)
        parents, depths, tags, names, hints, self.texts, link_chars = zip(
            *nodes, strict=True
        )
        self._titles = [page.title for page in pages]
        node_counts = [len(page.nodes) for page in pages]
        self.roots = np.cumsum([0, *node_counts[:-1]])
        self.page = np.repeat(np.arange(len(pages)), node_counts)
        self.parent = np.array(parents) + self.roots[self.page]
        self.parent[self.roots] = -1
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        self._tag = np.array([_TAG_IDS[tag] for tag in tags])
        self._hint = np.array(hints)
        self._names, self._chars = np.array(names, object), np.array(
            list(map(len, self.texts))
        )
        self._linked = np.minimum(link_chars, self._chars)
        self.is_text = self._chars > 0
        self._marked = self.has_tag(_BOILERPLATE_TAGS) | (self._hint >= Hint.CLUTTER)
        self.marks = self.from_above(self._marked)
        self._prose = (
            self._chars - (1 - _DISCOUNT) * self._linked
        ) * _DISCOUNT ** np.minimum(self.marks, 8)
        subtree_prose = self.from_below(self._prose)
        self.share = subtree_prose / np.maximum(
            subtree_prose[self.roots][self.page], 1e-30
        )

    def has_tag(self, tags: str) -> np.ndarray:
        """Return a mask of the nodes that have one of the space-separated tags."""
        return np.isin(self._tag, [_TAG_IDS[tag] for tag in tags.split()])

    def from_below(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node and its descendants."""
        sums = values.astype(float)
        for level in self.levels[:0:-1]:
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def from_above(self, values: np.ndarray) -> np.ndarray:
        """Sum the values over each node and its ancestors."""
        sums = values.astype(int)
        for level in self.levels[1:]:
            sums[level] += sums[self.parent[level]]
        return sums

    def joined_texts(self, is_selected: np.ndarray) -> list[str]:
        """Return each page's selected text blocks, joined with newlines."""
        lines = [[] for _ in self.roots]
        for node in np.flatnonzero(is_selected & self.is_text).tolist():
            lines[self.page[node]].append(self.texts[node])
        return list(map("\n".join, lines))

    def features(self) -> tuple[np.ndarray, int]:
        """Return a matrix of feature indices (nodes by feature crosses) and the size of the feature space."""
        traits = self._traits()
        columns = []
        n_features = 0
        for trait_names in _FEATURES:
            values, cardinalities = zip(*map(traits.get, trait_names), strict=True)
            columns.append(n_features + np.ravel_multi_index(values, cardinalities))
            n_features += math.prod(cardinalities)
        return np.column_stack(columns), n_features

    def _traits(self) -> dict[str, tuple[np.ndarray, int]]:
        """Return each trait's per-node values and cardinality. ``is_twin`` flags nodes with the core node's class names."""
        char_counts = self.from_below(self._chars)
        block_counts = self.from_below(self.is_text)
        core = self._core(block_counts)
        is_root = self.parent < 0
        to_core = self._relation(core)
        to_story = self._relation(self._story())
        in_article = self.from_above(self.has_tag("article") & (self.share >= 0.15)) > 0
        link_chars, paragraph_chars = map(
            self.from_below,
            (self._linked, self._chars * self.has_tag("p")[self.parent]),
        )
        return {
            "tag": (self._tag, len(_TAG_IDS)),
            "parent_tag": (np.where(is_root, 0, self._tag[self.parent]), len(_TAG_IDS)),
            "hint": (self._hint, len(Hint)),
            "kind": (
                np.where(self.is_text, 0, np.where(self.has_tag(_PROSE_TAGS), 1, 2)),
                3,
            ),
            "length": _bucketize(char_counts, 1, 25, 80, 300),
            "blocks": _bucketize(block_counts, 1, 2, 4, 10),
            "share": _bucketize(self.share, 0.02, 0.15, 0.5, 0.9),
            "links": _bucketize(
                link_chars / np.maximum(char_counts, 1), 0.01, 0.4, 0.8
            ),
            "in_paragraphs": _bucketize(
                paragraph_chars / np.maximum(char_counts, 1), 0.01, 0.99
            ),
            "to_core": (to_core, 5),
            "parent_to_core": (np.where(is_root, 0, to_core[self.parent]), 5),
            "to_story": (to_story, 5),
            "is_aside": (self.from_above(self._marked & (to_story > 1)) > 0, 2),
            "is_twin": (
                (self._names == self._names[core][self.page]) & (self._names != ""),
                2,
            ),
            "in_article": (in_article, 2),
            "has_article": (self.from_below(in_article)[self.roots][self.page] > 0, 2),
            "has_h1": (self.from_below(self.has_tag("h1")) > 0, 2),
        }

    def _core(self, block_counts: np.ndarray) -> np.ndarray:
        """Return each page's core node: the element whose single-block children contain the most prose."""
        single_block_nodes = np.flatnonzero(
            (block_counts == 1) & (self.parent >= 0) & (block_counts[self.parent] > 1)
        )
        return self._best_of_page(
            np.bincount(
                self.parent[single_block_nodes],
                self.share[single_block_nodes],
                len(block_counts),
            )
        )

    def _story(self) -> np.ndarray:
        """Return each page's smallest element containing its likeliest headline (or else longest block) plus more prose."""
        scores = self._prose / (1 + self._prose)
        for node in np.flatnonzero(
            self.is_text & self.has_tag("h1 h2")[self.parent] & (self._linked == 0)
        ).tolist():
            title = self._titles[self.page[node]]
            scores[node] += 2 * (
                self.texts[node] in title and 3 * len(self.texts[node]) > len(title)
            )
        scores += (
            self.is_text
            & self.has_tag("h1")[self.parent]
            & (self._prose > _SITE_NAME_CHARS)
        )
        anchor = self._best_of_page(scores)
        is_candidate = (self._relation(anchor) == 1) & (
            self.share > 1.05 * self.share[anchor][self.page]
        )
        return self._best_of_page(is_candidate * np.arange(len(scores)))

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, self.page))[self.roots]

    def _relation(self, targets: np.ndarray) -> np.ndarray:
        """Encode each node's relation to its page's target node: 0 self, 1 ancestor, 2 descendant, 3 preceding, 4 following."""
        is_target = np.bincount(targets, minlength=len(self.page)) > 0
        is_before = np.arange(len(self.page)) < targets[self.page]
        conditions = [
            is_target,
            self.from_below(is_target) > 0,
            self.from_above(is_target) > 0,
            is_before,
        ]
        return np.select(conditions, list(range(len(conditions))), len(conditions))


def _bucketize(values: np.ndarray, *boundaries: float) -> tuple[np.ndarray, int]:
    return np.digitize(values, boundaries), len(boundaries) + 1
