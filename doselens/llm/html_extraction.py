"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from doselens.llm.batches import map_texts
from doselens.llm.dom import Page, parse_page
from doselens.llm.fitting import sample_texts
from doselens.llm.page_forest import PageForest
from doselens.llm.page_layouts import generate_labelled_layouts
from doselens.llm.tree_crf import (
    CLUTTER,
    CONTENT,
    WRAPPER,
    fit_weights,
    build_potentials,
    sum_product,
)

SAMPLE_PAGES = 150
SAMPLE_BYTES = 4 << 20
N_SYNTHETIC_LAYOUTS = 600

_NEGLIGIBLE_THRESHOLD = 0.01


@dataclass(frozen=True)
class ContentModel:
    """Tree CRF whose ``weights`` define the parent-child potentials, indexed by feature and state pair."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, str]]) -> "ContentModel":
        """Train on (HTML, main text) pairs, where the main text has one block per line."""
        pages = [parse_page(html) for html, _ in examples]
        forest = PageForest(pages)
        is_main = np.concatenate(
            [
                _align_main_text(page, text)
                for page, (_, text) in zip(pages, examples, strict=True)
            ]
        )
        features, n_features = forest.features()
        states = _assign_node_states(forest, is_main)
        return cls(
            fit_weights(
                features,
                n_features,
                states,
                forest.is_text,
                forest.parent,
                forest.levels,
            )
        )

    @classmethod
    def for_crawl(
        cls,
        pages: DataFrame,
        max_pages: int = SAMPLE_PAGES,
        max_bytes: int = SAMPLE_BYTES,
        n_layouts: int = N_SYNTHETIC_LAYOUTS,
    ) -> "ContentModel":
        """Train on synthetic layouts and a bounded sample of pages pseudo-labelled by their ``<article>`` element."""
        sample = [
            html.decode(errors="replace")
            for html in sample_texts(pages, "html", max_pages, max_bytes)
        ]
        return cls.fit(
            [*generate_labelled_layouts(n_layouts), *_pseudo_label_pages(sample)]
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return page_id, url, the main ``text`` (one block per line) and the model's ``confidence`` for each row.

        A block is kept if its marginal probability of being content is at least half the page's maximum
        and is not negligible. The confidence is the mean probability that a block was classified
        correctly. A null or empty page yields an empty text. Each row is processed independently and
        without truncation, regardless of its id. Other columns are ignored.
        """
        return map_texts(
            pages,
            "html",
            ["page_id", "url"],
            self.read,
            "text string, confidence double",
        )

    def read(self, pages: Sequence[bytes]) -> dict:
        """Extract ``text`` and ``confidence`` from a non-empty batch of UTF-8 encoded pages."""
        forest = PageForest(
            [parse_page(html.decode(errors="replace")) for html in pages]
        )
        scores = sum(
            self.weights[feature_ids] for feature_ids in forest.features()[0].T
        )
        joint_probs, _ = sum_product(
            build_potentials(scores, forest.is_text), forest.parent, forest.levels
        )
        content_probs = joint_probs[:, :, CONTENT].sum(axis=1)
        max_probs = np.maximum.reduceat(content_probs * forest.is_text, forest.roots)
        is_content = (
            content_probs
            >= np.maximum(max_probs / 2, _NEGLIGIBLE_THRESHOLD)[forest.page]
        )
        expected_errors = np.bincount(
            forest.page, np.abs(is_content - content_probs) * forest.is_text
        )
        n_blocks = np.bincount(forest.page, forest.is_text)
        return {
            "text": forest.joined_texts(is_content),
            "confidence": 1 - expected_errors / np.maximum(n_blocks, 1),
        }


def _pseudo_label_pages(pages: Sequence[str]) -> list[tuple[str, str]]:
    """Label pages whose prose is mostly in one ``<article>`` with that element's headline and non-boilerplate text."""
    if not pages:
        return []
    forest = PageForest(list(map(parse_page, pages)))
    is_article = forest.has_tag("article") & (forest.marks == 0) & (forest.share > 0.5)
    is_main = (forest.from_above(is_article) > 0) & (
        (forest.marks == 0) | forest.has_tag("h1")[forest.parent]
    )
    candidates = zip(
        pages,
        forest.joined_texts(is_main),
        np.bincount(forest.page, is_article),
        strict=True,
    )
    return [
        (html, text)
        for html, text, n_articles in candidates
        if n_articles == 1 and text
    ]


def _align_main_text(page: Page, main_text: str) -> np.ndarray:
    """Return a mask of the nodes that match the lines of the main text.

    Matching backwards from the earliest possible end keeps the matched nodes close together.
    """

    def match_lines(lines: list[str], node_ids: range) -> list[int]:
        matches = []
        for node_id in node_ids:
            if (
                len(matches) < len(lines)
                and page.nodes[node_id].text == lines[len(matches)]
            ):
                matches.append(node_id)
        return matches

    block_texts = {node.text for node in page.nodes if node.text}
    lines = [line for line in main_text.split("\n") if line in block_texts]
    forward = match_lines(lines, range(len(page.nodes)))
    backward = match_lines(
        lines[: len(forward)][::-1], range(max(forward, default=0), 0, -1)
    )
    return np.isin(np.arange(len(page.nodes)), backward)


def _assign_node_states(forest: PageForest, is_main: np.ndarray) -> np.ndarray:
    """Assign each node its CRF state. Content starts at the lowest common ancestor of the main text blocks."""
    n_main_blocks = forest.from_below(is_main)
    is_common_ancestor = (
        (n_main_blocks == n_main_blocks[forest.roots][forest.page])
        & ~forest.is_text
        & (forest.parent >= 0)
    )
    states = np.full(len(n_main_blocks), CONTENT)
    states[forest.parent[is_common_ancestor]] = WRAPPER
    states[n_main_blocks == 0] = CLUTTER
    return states
