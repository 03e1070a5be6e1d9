"""Language identification using rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). Each n-gram is one to three
code points from a lowercased, space-padded word, packed into a single integer.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import changes
from wakeline.llm.columns import deterministic_uniform, with_struct_fields
from wakeline.llm.tasks import map_texts, ship_library, to_struct_array, to_utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 300

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_WINDOW = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    ``ranks[i, j]`` is the rank of ``grams[i]`` in language j, or -1 if outside its top ``size``.
    ``grams`` is sorted ascending. An extra last row of ``ranks`` covers out-of-vocabulary n-grams.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str, top: int) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score.

        The score is 1 - distance / maximum possible distance.
        """
        ngrams, counts = count_ngrams(text)
        if not ngrams.size or not self.grams.size:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: min(top, self.size)]]
        rows = np.searchsorted(self.grams, top_ngrams)
        profile_ranks = self.ranks[
            np.where(self.grams.take(rows, mode="clip") == top_ngrams, rows, -1)
        ]
        rank_diffs = np.abs(profile_ranks - np.arange(len(top_ngrams))[:, None])
        distances = np.where(profile_ranks < 0, self.size, rank_diffs).sum(axis=0)
        best_index = distances.argmin()
        return self.languages[best_index], 1 - distances[best_index] / (
            self.size * len(top_ngrams)
        )


def train_language_profiles(
    training_df: DataFrame, size: int = 1000, sample_size: int = 5000
) -> LanguageProfiles:
    """Build a profile of each language's top ``size`` n-grams from ``(doc_id, text, lang)`` rows.

    Languages with more than ``sample_size`` rows are deterministically downsampled to about that
    many. Rows with a null text or language are ignored. Frequency ties are broken by n-gram length,
    then code points. To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raise
    ``ValueError``.
    """
    ship_library(training_df.sparkSession)
    valid_df = training_df.select(
        "doc_id", *(F.col(name).cast("string") for name in ("text", "lang"))
    )
    valid_df = valid_df.where("lang IS NOT NULL AND text IS NOT NULL")
    language_counts = valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name over {MAX_LANGUAGES} languages")
    sample_rate = F.lit(1.0)
    for language, count in language_counts:
        sample_rate = F.when(F.col("lang") == language, sample_size / count).otherwise(
            sample_rate
        )
    sample_df = valid_df.where(
        deterministic_uniform("doc_id", "text") < sample_rate
    ).select("lang", "text")
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        sample_df.mapInArrow(
            _count_by_language, "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("rank"))
        .where(F.col("rank") <= size)
        .toArrow()
    )
    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full(
        (len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size - 1)
    )
    ranks[rows, columns] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_language(
    docs_df: DataFrame, profiles: LanguageProfiles, top: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1] using the ``top`` n-grams of each full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    profiles are empty. Ties go to the first language in code-point order. Each row is classified
    independently, including duplicates. Existing columns with the output names are overwritten;
    other columns are preserved.
    """
    broadcast_profiles = docs_df.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> pa.Array:
        matches = [
            broadcast_profiles.value.nearest(text.decode(errors="replace"), top)
            for text in to_utf8_bytes(texts)
        ]
        return to_struct_array(
            lang_pred=pa.array([language for language, _ in matches], pa.string()),
            score=pa.array([score for _, score in matches], pa.float64()),
        )

    prediction = map_texts(
        F.col("text"), predict, "struct<lang_pred: string, score: double>"
    )
    return with_struct_fields(docs_df, prediction, "lang_pred", "score")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's distinct n-grams in ascending order, along with their counts."""
    padded = f" {text}  "
    ngrams, counts = _count_window_ngrams(padded[: _WINDOW + 2])
    for start in range(_WINDOW, len(padded) - 2, _WINDOW):
        window_ngrams, window_counts = _count_window_ngrams(
            padded[start : start + _WINDOW + 2]
        )
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, window_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_window_ngrams(window: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the window's last two code points."""
    code_points = _lowercase_letter_table()[
        np.frombuffer(window.encode("utf-32-le"), "<u4")
    ]
    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    bigrams = first << _CODE_POINT_BITS | second
    is_letter = first != _SPACE
    next_is_letter = second != _SPACE
    trigrams = (bigrams << _CODE_POINT_BITS | third)[next_is_letter]
    ngrams = np.sort(
        np.concatenate(
            [first[is_letter], bigrams[is_letter | next_is_letter], trigrams]
        )
    )
    starts = np.flatnonzero(changes(ngrams))
    return ngrams[starts], np.diff(starts, append=len(ngrams))


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else _SPACE for c in chars), np.int64
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = to_utf8_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = count_ngrams(b" ".join(texts).decode(errors="replace"))
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }
            yield pa.record_batch(columns)
