"""Term counting and feature selection for binary text classification.

A term is a lowercase word or a word prefix, written ``idio*``. Prefixes let one term cover all
inflections and compounds of a stem, in any language with space-delimited words.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lossrun.llm.arrays import (
    as_lists,
    expand_words,
    parent_indices,
    run_start_mask,
    split_words,
)

STEM_LENGTHS = range(3, 9)
# A term's feature value is zero below this relative frequency and saturates at this count.
SATURATION_FREQUENCY = 1 / 500
SATURATION_COUNT = 3
# Term selection thresholds: lift in the positive class, overall log-likelihood ratio, and
# log-likelihood ratio after down-weighting the texts covered by previously selected terms.
MIN_LIFT = 8
MIN_EVIDENCE = 4.5
MIN_NEW_EVIDENCE = 0.5


class TermCounts(NamedTuple):
    """Sparse term counts: term ``terms[i]`` occurs ``counts[i]`` times in text ``texts[i]``.

    ``words`` holds the total word count of each text.
    """

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def featured(self) -> np.ndarray:
        """Return the feature value, from 0 to 1, of each (text, term) pair."""
        is_frequent = self.counts >= SATURATION_FREQUENCY * self.words[self.texts]
        return is_frequent * np.minimum(self.counts / SATURATION_COUNT, 1)


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[TermCounts, pa.Array]:
    """Return per-text term counts and the vocabulary, which defaults to all terms in ``texts``."""
    words = split_words(texts)
    lowered = pc.ascii_trim(pc.utf8_lower(words.distinct), ".,")
    if vocabulary is not None:
        # Few words contain the prefix of a vocabulary term, so filter before splitting.
        prefixes = {
            term.rstrip("*")[: STEM_LENGTHS[0]] for term in vocabulary.to_pylist()
        }
        lowered = pc.if_else(
            pc.match_substring_regex(lowered, "|".join(prefixes)), lowered, None
        )
    parts = pc.split_pattern_regex(lowered, r"[^\pL\pM\pN]+")
    tokens = parts.flatten()
    token_word_ids = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    forms = [tokens.filter(lengths > 0)]
    word_ids = [token_word_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        forms.append(
            pc.utf8_replace_slice(tokens.filter(lengths >= length), length, 2**31, "*")
        )
        word_ids.append(token_word_ids[lengths >= length])
    forms = pa.concat_arrays(forms)
    vocabulary = forms.unique() if vocabulary is None else vocabulary
    term_ids = pc.fill_null(pc.index_in(forms, vocabulary), -1).to_numpy()
    term_ids, word_ids = (
        term_ids[term_ids >= 0],
        np.concatenate(word_ids)[term_ids >= 0],
    )

    terms_per_word = as_lists(
        term_ids[word_ids.argsort()], np.bincount(word_ids, minlength=len(parts))
    )
    terms, offsets = expand_words(words, terms_per_word)
    packed_pairs = np.sort(parent_indices(np.diff(offsets)) << 32 | terms)
    run_starts = np.flatnonzero(run_start_mask(packed_pairs))
    counts = np.diff(run_starts, append=len(packed_pairs))
    packed_pairs = packed_pairs[run_starts]
    return (
        TermCounts(
            packed_pairs >> 32,
            packed_pairs & 0xFFFFFFFF,
            counts,
            np.diff(words.offsets),
        ),
        vocabulary,
    )


def evidence(
    pos_hits: np.ndarray, neg_hits: np.ndarray, pos_total: float, neg_total: float
) -> np.ndarray:
    """Return each term's log-likelihood ratio (Dunning, 1993), or 0 if its lift <= ``MIN_LIFT``.

    A term occurs in ``pos_hits`` of ``pos_total`` positive texts and in ``neg_hits`` of
    ``neg_total`` negative texts.
    """

    def log_likelihood(hits: np.ndarray, total: float) -> np.ndarray:
        observed = np.stack([hits, total - hits]).clip(1e-12)
        return (observed * np.log(observed / max(total, 1e-12))).sum(axis=0)

    unpooled = log_likelihood(pos_hits, pos_total) + log_likelihood(neg_hits, neg_total)
    log_ratio = unpooled - log_likelihood(pos_hits + neg_hits, pos_total + neg_total)
    return np.where(
        pos_hits * neg_total > MIN_LIFT * neg_hits * pos_total, log_ratio, 0
    )


def select_discriminative_terms(
    counts: TermCounts, candidates: Sequence[str], labels: np.ndarray, limit: int
) -> list[int]:
    """Greedily select up to ``limit`` terms that predict the positive class; return their indices.

    Each selection halves the weight of texts where the term is saturated. Later selections then
    cover other texts (e.g. in a rarer language) rather than incidental words in the same texts.
    """
    features, is_positive = counts.featured(), labels[counts.texts]
    neg_hits = np.bincount(counts.terms, features * ~is_positive, len(candidates))
    texts, terms, features = (
        counts.texts[is_positive],
        counts.terms[is_positive],
        features[is_positive],
    )
    weights = labels.astype(float)
    neg_total = np.count_nonzero(~labels)

    def compute_gains() -> np.ndarray:
        pos_hits = np.bincount(terms, weights[texts] * features, len(candidates))
        return evidence(pos_hits, neg_hits, weights.sum(), neg_total).round(9)

    stems = np.strings.rstrip(np.array(candidates, str), "*")
    selected = []
    is_eligible = compute_gains() >= MIN_EVIDENCE
    while (
        len(selected) < limit
        and (gains := compute_gains() * is_eligible).max(initial=0) >= MIN_NEW_EVIDENCE
    ):
        selected.append(best := int(gains.argmax()))
        weights[texts[terms == best]] /= 1 + features[terms == best]
        is_eligible &= ~(
            np.strings.startswith(stems, stems[best])
            | np.strings.startswith(stems[best], stems)
        )
    return selected
