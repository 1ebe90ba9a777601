"""Per-block features for the labeller: tag paths, hashed words and numeric features."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossrun.llm.arrays import lengths_to_offsets, ranges, split_words
from lossrun.llm.html_blocks import (
    CONTENT,
    CONTENT_TAGS,
    FURNITURE,
    BOILERPLATE_TAGS,
    Page,
)
from lossrun.llm.shingles import hash_words

PATH_BUCKETS = 4096
WORD_BUCKETS = 8192
NUM_NUMERIC_FEATURES = 12
# The two features that indicate whether a block is marked up as content or boilerplate.
LANDMARK_FEATURES = slice(1, 3)
# Paths are truncated to this many of the innermost tags and name tokens.
PATH_TOKENS = 12


class Bags(NamedTuple):
    """One bag of hash bucket ids per block, stored contiguously."""

    buckets: np.ndarray
    sizes: np.ndarray

    def take(self, block_idx: np.ndarray) -> "Bags":
        """Return the bags at the given block indices."""
        positions = ranges(
            lengths_to_offsets(self.sizes)[block_idx], self.sizes[block_idx]
        )
        return Bags(self.buckets[positions], self.sizes[block_idx])


class Features(NamedTuple):
    """Block features for a batch of pages, where page ``i`` has ``lengths[i]`` blocks."""

    paths: Bags
    words: Bags
    measures: np.ndarray
    lengths: np.ndarray

    def take(self, page_idx: np.ndarray) -> tuple["Features", np.ndarray]:
        """Return the features of the given pages and the indices of their blocks."""
        block_idx = ranges(
            lengths_to_offsets(self.lengths)[page_idx], self.lengths[page_idx]
        )
        fields = (
            self.paths.take(block_idx),
            self.words.take(block_idx),
            self.measures[block_idx],
        )
        return Features(*fields, self.lengths[page_idx]), block_idx


def extract_features(
    pages: Sequence[Page], mask_flags: Sequence[bool] | None = None
) -> Features:
    """Extract features for every block of ``pages``.

    Pages flagged in ``mask_flags`` have their semantic markup masked: content and boilerplate tags
    become ``div``, and name tokens and landmarks are dropped.
    """
    paths, numeric_features = [], []
    for page, mask_markup in zip(pages, mask_flags or [False] * len(pages)):
        paths += _extract_path_tokens(page, mask_markup)
        numeric_features += _extract_numeric_features(page, mask_markup)
    tokens = pa.array(chain.from_iterable(paths), pa.string()).dictionary_encode()
    path_buckets = (hash_words(tokens.dictionary) % PATH_BUCKETS).astype(np.int64)

    texts = [block.text for page in pages for block in page.blocks]
    words = split_words(pa.array(texts, pa.string()))
    normalised = pc.ascii_trim(pc.utf8_lower(words.distinct), ".,:;!?")
    word_buckets = (hash_words(normalised) % WORD_BUCKETS).astype(np.int64)
    return Features(
        Bags(path_buckets[tokens.indices], np.fromiter(map(len, paths), np.int64)),
        Bags(word_buckets[words.codes], np.diff(words.offsets)),
        _scale_features(
            np.array(numeric_features, np.float32).reshape(-1, NUM_NUMERIC_FEATURES)
        ),
        np.array([len(page.blocks) for page in pages], np.int64),
    )


def _extract_path_tokens(page: Page, mask_markup: bool) -> list[tuple[str, ...]]:
    paths = {None: ()}
    for element in page.elements:
        tokens = (element.tag, *element.names)
        if mask_markup:
            tokens = (
                ("div",)
                if element.tag in CONTENT_TAGS | BOILERPLATE_TAGS
                else tokens[:1]
            )
        paths[element] = (tokens + paths[element.parent])[:PATH_TOKENS]
    leaf_paths = (paths[block.element] for block in page.blocks)
    return [(f"leaf {path[0]}", *path) for path in leaf_paths]


def _extract_numeric_features(page: Page, mask_markup: bool) -> list[tuple[float, ...]]:
    total_chars = page.elements[0].chars or 1
    rows = []
    previous_parent = None
    title_parents = {element.parent for element in page.elements if element.tag == "h1"}
    title_subtrees = title_parents.copy()
    for element in page.elements:
        if element.parent in title_subtrees:
            title_subtrees.add(element)
    for position, (text, link_chars, element) in enumerate(page.blocks):
        parent = element.parent or element
        landmark = None if mask_markup else element.landmark
        rows.append(
            (
                len(text),
                landmark == CONTENT,
                landmark == FURNITURE,
                link_chars / len(text),
                element.chars / total_chars,
                parent.chars / total_chars,
                (parent.parent or parent).chars / total_chars,
                parent is previous_parent,
                element in title_parents or parent in title_parents,
                bool(title_parents) and element not in title_subtrees,
                text[-1] in ".!?",
                position / len(page.blocks),
            )
        )
        previous_parent = parent
    return rows


def _scale_features(features: np.ndarray) -> np.ndarray:
    """Log-scale text length and upweight the landmark features, the most reliable signal."""
    features[:, 0] = np.log(features[:, 0]) / 2 - 2
    features[:, LANDMARK_FEATURES] *= 4
    return features
