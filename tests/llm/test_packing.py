"""Tests for tokenization, chunking and sequence packing."""

import os
import struct
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.llm import tokens
from wakeline.llm.packing import assemble_sequences, pack_chunks
from wakeline.llm.packing_plan import (
    fit_pattern_counts,
    find_exact_fit_patterns,
    plan_sequences,
)
from wakeline.llm.tokens import tokenize_and_chunk, default_tokenizer_path, task_encoder

CHUNKS_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 15,
        "a " * 16,
        "it's x<|endoftext|>y \u0301",
        generate_text(3000, 1, "de"),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 16):
            chunk = ids[start : start + 16]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start // 16, start, len(chunk), checksum, chunk))
    docs = with_conflicting_columns(create_texts_df(spark, rows), "piece", "length")
    assert to_multiset(tokenize_and_chunk(docs, 16, tokenizer=path)) == to_multiset(
        expected
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("aJs'.,!&<|@[`{ \n\u030cİé7Σ", max_size=20), max_size=4))
def test_word_caching_preserves_token_ids(plain_tokenizer, texts):
    ids, offsets = task_encoder(default_tokenizer_path())(pa.array(texts, pa.string()))
    expected = [
        plain_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_batch_encoding_preserves_token_ids_when_cache_is_full(
    plain_tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    chars = list(map(chr, range(0x600)))
    templates = ["{0}", "a{0}", "{0}é", "J{0}ß,", "{0}{0}σ", "a{0}"]
    texts = [" ".join(map(template.format, chars)) for template in templates]
    encoder = tokens.Encoder(default_tokenizer_path())
    for text in [*texts, generate_text(30_000, 1, "de"), "é" * 5000, "42", ""]:
        ids, _ = encoder(pa.array([text]))
        assert (
            ids.tolist() == plain_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_recognizes_added_token_inside_word(tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens(["qzx"])
    tokenizer.save(path)
    ids, _ = tokens.Encoder(path)(pa.array(["one aqzxb"]))
    assert ids.tolist() == tokenizer.encode("one aqzxb", add_special_tokens=False).ids


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_allocates_one_slot_per_chunk(counts):
    plan = plan_sequences(np.array([0, *counts]))
    slots = Counter()
    for pattern, repeats in plan.items():
        assert repeats > 0 and sum(pattern) <= len(counts)
        for length in pattern:
            slots[length] += repeats
    assert slots == Counter(dict(enumerate(counts, start=1)))


def test_least_squares_recovers_pattern_counts_from_histogram():
    expected_counts = {(20, 0, 0): 5, (13, 7, 0): 40, (9, 6, 5): 25}
    histogram = np.zeros(21, np.int64)
    for pattern, repeats in expected_counts.items():
        histogram[list(filter(None, pattern))] += repeats
    patterns = find_exact_fit_patterns(histogram)
    fitted_counts = zip(
        map(tuple, patterns.tolist()), fit_pattern_counts(patterns, histogram).round()
    )
    assert {
        pattern: repeats for pattern, repeats in fitted_counts if repeats
    } == expected_counts


@pytest.mark.parametrize("count", [500, 1_000_000])
def test_sequence_count_is_within_tolerance_of_lower_bound(count):
    lengths = (
        np.random.default_rng(1).lognormal(6.4, 0.9, count).clip(1, 4096).astype(int)
    )
    sequence_count = plan_sequences(np.bincount(lengths, minlength=4097)).total()
    assert sequence_count <= np.ceil(lengths.sum() / 4096) * 1.001


def test_sequences_are_contiguous_with_skewed_chunk_lengths(spark):
    rows = [(n, 0, 5 if n % 3 else n % 16 + 1) for n in range(600)] + [
        (None, 0, 3),
        (7, 0, 5),
    ] * 2
    chunks_df = with_conflicting_columns(
        frame(spark, CHUNKS_SCHEMA, rows), "offset", "sequence_id"
    )
    packed_rows = pack_chunks(chunks_df, capacity=16).orderBy("offset").collect()
    assert to_multiset(row[:3] for row in packed_rows) == to_multiset(rows)
    for sequence_id in {row.sequence_id for row in packed_rows}:
        sequence_rows = [row for row in packed_rows if row.sequence_id == sequence_id]
        *offsets, total_length = accumulate(
            (row.length for row in sequence_rows), initial=0
        )
        assert [row.offset for row in sequence_rows] == offsets and total_length <= 16


def test_assembled_sequences_preserve_all_chunks(spark):
    docs = create_texts_df(spark, [(n, generate_text(n, n)) for n in range(30)])
    packed_df = pack_chunks(tokenize_and_chunk(docs, 32), capacity=32)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert sequence.ids[chunk.offset : chunk.offset + chunk.length] == chunk.ids
        assert sequence.doc_ids[sequence.offsets.index(chunk.offset)] == chunk.doc_id


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_chunks(tokenize_and_chunk(create_texts_df(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            frame(spark, CHUNKS_SCHEMA, [(1, 0, None), (2, 0, 0), (3, 0, 17)]),
            capacity=16,
        )
