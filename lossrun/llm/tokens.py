"""Encode full texts as token ids using a ``tokenizers`` vocabulary file.

A vocabulary with end-of-word tokens encodes each word independently. Because words repeat across a
corpus, each distinct word is encoded once per task, which gives the same ids several times faster.
For any other vocabulary, texts are passed to the tokenizer unchanged.
"""

import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lossrun.llm.arrays import (
    as_lists,
    expand_words,
    list_lengths,
    lengths_to_offsets,
    split_words,
)

# Latin letters that normalisation leaves unchanged apart from case.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
WORDS_PER_CALL = 200
REMEMBERED_WORDS = 500_000

# Per-word encoding is enabled only if it matches the tokenizer's output for this text.
PROBE = " The CAFÉ's  naïve,\towner paid 1,250.50 (twice)...\nStraße? Ok; é 中文 end. "


class TextEncoder:
    """Encodes batches of texts with the tokenizer defined by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.by_word = False
        if suffix:
            self._plain_tokenizer = Tokenizer(self._tokenizer.model)
            self._plain_tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            self._known_words = pa.array([], pa.string())
            self._known_ids = pa.array([], pa.list_(pa.int32()))
            self.by_word = self._splits_at_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offset of each text. Null texts have no ids."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids_per_text = _encode_each(
            self._tokenizer, pc.fill_null(texts, "").to_pylist()
        )
        return ids_per_text.flatten().to_numpy(), lengths_to_offsets(
            list_lengths(ids_per_text)
        )

    def _splits_at_words(self) -> bool:
        ids = _encode_each(self._plain_tokenizer, ["two words"]).flatten().to_numpy()
        if self._ends_word[ids].sum() != 2:
            return False
        expected = _encode_each(self._tokenizer, [PROBE]).flatten()
        return np.array_equal(self._encode_by_word(pa.array([PROBE]))[0], expected)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word as a lowercase stem of ``PLAIN_LETTERS`` plus a remainder.

        The remainder is the trailing punctuation, so ``Word,`` and ``word`` share a stem encoding.
        A word of any other form is treated entirely as remainder.
        """
        words = split_words(texts)
        stems = pc.ascii_rtrim(words.distinct, string.punctuation)
        suffixes = pc.utf8_ltrim(words.distinct, PLAIN_LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        plain_stems = pc.if_else(is_plain, pc.utf8_lower(stems), "").dictionary_encode()
        remainders = pc.if_else(is_plain, suffixes, words.distinct).dictionary_encode()

        stem_ids = self._recall(plain_stems.dictionary)
        remainder_ids = _encode_each(self._tokenizer, remainders.dictionary.to_pylist())
        part_indices = np.column_stack(
            [plain_stems.indices, remainders.indices.to_numpy() + len(stem_ids)]
        )
        parts = pa.concat_arrays([stem_ids, remainder_ids]).take(part_indices.ravel())
        ids_per_word = as_lists(
            parts.flatten(), list_lengths(parts).reshape(-1, 2).sum(axis=1)
        )
        return expand_words(words, ids_per_word)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of plain words, encoding only cache misses.

        The cache is bounded and keeps the first words seen, which include the common ones.
        """
        indices = (
            pc.fill_null(pc.index_in(words, self._known_words), -1).to_numpy().copy()
        )
        new_words = words.filter(indices < 0).cast(pa.string())
        indices[indices < 0] = len(self._known_ids) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._known_ids, self._encode_plain(new_words)])
        if len(ids) <= REMEMBERED_WORDS:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in batches, then split the ids at end-of-word tokens."""
        word_array = words.to_numpy(zero_copy_only=False)
        starts = range(0, len(word_array), WORDS_PER_CALL)
        lines = [
            " ".join(word_array[start : start + WORDS_PER_CALL]) for start in starts
        ]
        ids = _encode_each(self._plain_tokenizer, lines).flatten().to_numpy()
        lengths = np.zeros(len(word_array), np.int64)
        lengths[word_array != ""] = np.diff(
            np.flatnonzero(self._ends_word[ids]), prepend=-1
        )
        return as_lists(ids, lengths)


def _encode_each(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    # Encode one text per call so the tokenizer uses only the single core allocated to the task.
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return as_lists(
        np.fromiter(chain.from_iterable(ids), np.int32),
        [len(text_ids) for text_ids in ids],
    )
