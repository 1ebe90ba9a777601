import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lossrun.llm import packing, queries, tokens
from lossrun.llm.tokens import TextEncoder
from tests.llm.support import (
    documents,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "İstanbul ΣΑΣ J̌ café,, ...x",
    "a\xa0b c <|endoftext|>d",
    "😀!",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("aBé'sÿß×.,#_ \t\n\x1c\x85\xa0́1Σİ中") | st.text() | st.none(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.by_word
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_token_ids(tokenizer, text) for text in texts
    ]


def test_encodes_words_beyond_cache_limit(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 0)
    for text in ["the unheardof Wordings", "wordings, the"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(
            tokenizer, text
        )


def test_whitespace_preserving_tokenizer_uses_full_text_encoding():
    tokenizer_json = (
        Path(queries.get_tokenizer_path()).with_name("byte_bpe_50k.json").read_text()
    )
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    token_ids, _ = encoder.encode(pa.array(EDGE_CASE_TEXTS))
    assert not encoder.by_word
    assert token_ids.tolist() == [
        i for text in EDGE_CASE_TEXTS for i in encode_token_ids(tokenizer, text)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 60),
)
def test_find_best_fill_matches_brute_force(available, capacity):
    choices = product(*(range(count + 1) for count in available.values()))
    totals = (
        sum(n * length for n, length in zip(choice, available)) for choice in choices
    )
    selected = packing.find_best_fill(available, capacity)
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(available)


def test_plan_covers_all_chunks_and_stays_compact_for_large_corpus():
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12 // length) + 1 for length in range(1, 2049)
    }
    patterns = packing.plan_sequences(histogram, 2048)
    packed_counts = Counter()
    for counts, repeats in patterns:
        assert sum(length * count for length, count in counts.items()) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in counts.items()}
        )
    assert packed_counts == histogram and len(patterns) < 10_000


def test_plan_finds_exact_fits_missed_by_greedy_longest_first():
    assert packing.plan_sequences({4: 2, 3: 4}, 10) == [
        packing.PackingPattern({4: 1, 3: 2}, 2)
    ]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 20_000),
        *[generate_text(1, 5)] * 40,
    ]
    texts += [generate_text(n, n % 30) for n in range(80)]
    doc_ids = [None, 7, 7, *range(3, len(texts))]
    docs_df = with_clashing_columns(documents(spark, texts * 2, doc_ids * 2))
    chunks_df = packing.pack_documents(
        docs_df, queries.get_tokenizer_path(), end_id=1, capacity=64
    ).cache()
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(chunks_df, 0, 64).collect()
    }

    expected = Counter()
    for doc_id, text in zip(doc_ids * 2, texts * 2):
        token_ids = [*encode_token_ids(tokenizer, text), 1]
        for start in range(0, len(token_ids), 64):
            expected[doc_id, start, len(token_ids), *token_ids[start : start + 64]] += 1
    actual = Counter()
    for chunk in chunks_df.collect():
        packed_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ]
        actual[
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            *packed_ids[: chunk.length].tolist(),
        ] += 1
    assert actual == expected
    assert sorted(sequences) == list(range(len(sequences)))
    assert {len(row.ids) for row in sequences.values()} == {4 * 64}


def test_chunk_assignment_is_independent_of_partitioning(spark):
    rows = [(n, 0, n * n % 50 + 1, "stale") for n in range(300)]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, offset string"
    )
    single_partition_df, multi_partition_df = (
        packing.assign_chunks_to_sequences(chunks_df.repartition(n), 64) for n in (1, 7)
    )
    assert single_partition_df.columns == [
        "doc_id",
        "start",
        "length",
        "sequence_id",
        "offset",
    ]
    assert collect_sorted_tuples(single_partition_df) == collect_sorted_tuples(
        multi_partition_df
    )
    with pytest.raises(ValueError, match="1 to 10 ids"):
        packing.assign_chunks_to_sequences(chunks_df, 10)


def test_pack_documents_handles_empty_input(spark):
    assert packing.pack_documents(
        documents(spark, []), queries.get_tokenizer_path(), 1
    ).isEmpty()


def test_corpus_is_packed_contiguously_with_little_padding(
    spark, small_tables, tokenizer
):
    rows = pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    tokens_by_doc = {
        row["doc_id"]: np.array([*encode_token_ids(tokenizer, row["text"]), 1], "<u4")
        for row in rows
    }
    sequence_lengths = defaultdict(int)
    for chunk in (
        queries.packed_sequences(spark, small_tables).orderBy("offset").collect()
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= -(-total_tokens // 2048) + 1
