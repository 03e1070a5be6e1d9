"""Tokenize full texts using a ``tokenizers`` vocabulary file that every executor can read."""

import os
import unicodedata
import zlib
from array import array
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from wakeline.llm.arrays import sizes_to_offsets, concat_ranges
from wakeline.llm.tasks import map_texts, to_struct_array, to_utf8_bytes
from wakeline.llm.words import Words

# Only distinct words are looked up, and larger chunks have proportionally fewer of them.
ENCODING_CHUNK_BYTES = 4 << 20
REMEMBERED_WORDS = 500_000

_ENCODE_BATCH_SIZE = 4096
_SHORT_WORD_BYTES = 32
_TRAILING_PUNCTUATION = ".,;:!?#$%&*"
_PUNCTUATION_PROBE = "".join(
    f"Word{mark} AND{mark * 3} " for mark in _TRAILING_PUNCTUATION
)
_PUNCTUATION_PROBE += "It's 42,  Größe\tof\nthe\r\n«été» .\x0b\x0c漢字 a"
# Lowercase Latin, Greek and Cyrillic letters, which stay NFC-normalised in any combination.
_PLAIN_LETTERS = "".join(
    letter
    for letter in map(chr, range(0x500))
    if unicodedata.category(letter) == "Ll" and unicodedata.is_normalized("NFC", letter)
)
_PLAIN_PROBE = [*_PLAIN_LETTERS, _PLAIN_LETTERS, "word", "its", "cannot", "größe"]


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Encoder:
    """Caching encoder that returns the same token ids as the underlying tokenizer.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and cached, which is many times faster. If the tokenizer is
    also case-insensitive and splits off punctuation, ``Word,`` and ``word`` share a cache entry.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size: int = self._tokenizer.get_vocab_size()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._bare_model = _BareModel.of(self._tokenizer)
        text_ids, *word_ids = self._encode(
            [_PUNCTUATION_PROBE.encode(), *_PUNCTUATION_PROBE.encode().split()]
        )
        self._by_word = text_ids == b"".join(word_ids)
        self._by_stem = (
            word_ids
            == self._recall_by_stem(pa.array(_PUNCTUATION_PROBE.split())).to_pylist()
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if not self._by_word:
            encoded = self._encode(to_utf8_bytes(texts))
            return np.frombuffer(b"".join(encoded), "I"), sizes_to_offsets(
                [len(e) // 4 for e in encoded]
            )
        words = Words.of(texts)
        encode_cached = self._recall_by_stem if self._by_stem else self._recall
        encoded = encode_cached(words.vocabulary).take(words.codes)
        offsets = (
            sizes_to_offsets(pc.binary_length(encoded).to_numpy())[words.bounds] // 4
        )
        return np.frombuffer(encoded.buffers()[2], "I", offsets[-1]), offsets

    def _recall_by_stem(self, words: pa.Array) -> pa.Array:
        parts = _split_trailing_punctuation(words).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        separator = pa.scalar(b"", ids.type)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], separator
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct words. Cache the first short ones seen, as frequent words occur early."""
        words = words.cast(pa.large_binary())
        cache_indices = _lookup_word_indices(words, self._known_words)
        new_words = words.filter(cache_indices.is_null())
        new_ids = self._encode_words(new_words)
        encoded = pc.replace_with_mask(
            self._known_ids.take(cache_indices), cache_indices.is_null(), new_ids
        )
        if free_slots := REMEMBERED_WORDS - len(self._known_words):
            is_short = pc.less_equal(pc.binary_length(new_words), _SHORT_WORD_BYTES)
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_short)[:free_slots]]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)[:free_slots]]
            )
        return encoded

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not self._bare_model:
            return pa.array(self._encode(words.to_pylist()), words.type)
        texts = words.view(pa.large_string())
        plain_mask = _is_plain(texts)
        other_mask = pc.invert(plain_mask)
        other_ids = pa.array(
            self._encode(words.filter(other_mask).to_pylist()), words.type
        )
        plain_ids = self._bare_model.encode(texts.filter(plain_mask))
        return pc.replace_with_mask(
            pc.replace_with_mask(words, other_mask, other_ids), plain_mask, plain_ids
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode(errors="replace")
                for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [array("I", result.ids).tobytes() for result in results]
        return encoded


class _BareModel:
    """Fast path that runs only the tokenizer's model, for plain words that need no normalisation.

    Thousands of words are encoded as one text, and the ids are split at end-of-word tokens.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        self._tokenizer = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_BareModel | None":
        """Return a model if it marks word ends and matches the tokenizer's output, else None."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not suffix or any(marker.isalpha() for marker in (suffix, *added_tokens)):
            return None
        model = cls(tokenizer, suffix)
        results = tokenizer.encode_batch_fast(_PLAIN_PROBE, add_special_tokens=False)
        expected = [array("I", result.ids).tobytes() for result in results]
        return (
            model
            if model.encode(pa.array(_PLAIN_PROBE)).to_pylist() == expected
            else None
        )

    def encode(self, words: pa.Array) -> pa.Array:
        ids = array("I")
        for start in range(0, len(words), _ENCODE_BATCH_SIZE):
            text = " ".join(
                words[start : start + _ENCODE_BATCH_SIZE].to_numpy(zero_copy_only=False)
            )
            ids.extend(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
        word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, "I")]) + 1
        buffers = [
            None,
            pa.py_buffer(np.append(0, word_ends * ids.itemsize)),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(word_ends), buffers)


def _is_plain(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")


def _lookup_word_indices(words: pa.Array, cached_words: pa.Array) -> pa.Array:
    """Return each distinct word's index in ``cached_words``, or null if it is missing.

    The hash table is built on ``words``, the smaller side.
    """
    matches = pc.index_in(cached_words, words)
    indices = np.full(len(words), -1)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return pa.array(indices, mask=indices < 0)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split off trailing punctuation after an ASCII letter; return all stems, then all suffixes.

    A-Z are lowercased only if the result has just plain letters. Next to other characters,
    lowercasing could change Unicode composition.
    """
    sizes = pc.binary_length(words).to_numpy()
    word_offsets = sizes_to_offsets(sizes)
    data = words.buffers()[2]
    stem_ends = (
        word_offsets[:-1]
        + pc.binary_length(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)).to_numpy()
    )
    after_letter = (np.frombuffer(data, np.uint8)[stem_ends - 1] | 0x20) - ord("a") < 26
    offsets = np.repeat(word_offsets, 2)[:-1]
    offsets[1::2] = np.where(
        after_letter & (stem_ends > word_offsets[:-1]), stem_ends, word_offsets[1:]
    )
    parts = pa.LargeStringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), data
    )
    lowercased = pc.ascii_lower(parts)
    changed = pc.not_equal(lowercased, parts)
    can_lowercase = pc.replace_with_mask(
        changed, changed, _is_plain(lowercased.filter(changed))
    )
    normalised = pc.if_else(can_lowercase, lowercased, parts)
    return normalised.take(np.arange(len(parts)).reshape(-1, 2).T.ravel())


@cache
def task_encoder(path: str) -> Encoder:
    """Return this Python worker's cached encoder, single-threaded because a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def tokenize_and_chunk(
    docs: DataFrame,
    max_length: int = 4096,
    eos_id: int = 1,
    tokenizer: str | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split sequences longer than ``max_length``.

    Returns ``(doc_id, piece, start, length, ids_crc32)``, plus ``ids`` if ``keep_ids`` is set. The
    checksum covers the ids as little-endian 32-bit integers. A null or empty text produces one
    chunk containing only the EOS id. Every row is treated as a document, even if its id is null
    or duplicated. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer_path()

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, doc_offsets = task_encoder(path)(texts)
        ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<i4")
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        chunk_counts = -(-np.diff(doc_offsets) // max_length)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            np.repeat(doc_offsets[:-1], chunk_counts) + chunk_indices * max_length,
            len(ids),
        )
        fields = {
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": np.diff(chunk_offsets),
            "ids_crc32": np.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(chunk_offsets)], np.int64
            ),
        }
        if keep_ids:
            fields["ids"] = pa.ListArray.from_arrays(chunk_offsets, ids)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(chunk_counts), to_struct_array(**fields)
        )

    fields = "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
    result_type = f"array<struct<{fields}{', ids: array<int>' if keep_ids else ''}>>"
    chunks = map_texts(
        F.col("text"), encode_and_split, result_type, ENCODING_CHUNK_BYTES
    )
    return docs.select("doc_id", F.inline(chunks))
