"""Quality filters for repetition within a text and boilerplate lines across a host's documents."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import let, temp_column_name, with_struct_fields
from wakeline.llm.tasks import map_texts, to_struct_array, to_utf8_bytes
from wakeline.llm.words import Shingles, Words
from wakeline.operators.joins import detect_hot_keys, join_with_salting
from wakeline.session import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality filters.

    A line is boilerplate if its per-host document frequency exceeds both ``max_documents`` and
    ``max_host_share``. The share scales the rule to any corpus size; the count protects small hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 3
    max_host_share: float = 0.01
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute statistics for rows ``(doc_id, text)``, remove boilerplate and flag rows to keep.

    The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once);
    - ``base_failed``: the text is too short or too repetitive;
    - ``n_removed_lines``, ``n_removed_chars`` and ``clean_text``, the text without boilerplate;
    - ``kept``: not ``base_failed``, and at most ``max_removed_share`` of the text was removed.

    Identical texts count as one document per host, so duplicate texts or rows do not inflate line
    frequencies. Null hosts are grouped as one host. A value equal to a threshold passes. A null or
    empty text has no words, fails, and is returned unchanged. Texts are never truncated. The id is
    only used to salt heavily duplicated texts, and may be null. Existing output columns are
    overwritten; other columns are preserved.
    """
    text = F.col("text").cast("string")
    host_key = F.xxhash64(F.col(host_col).cast("string"))
    doc_hash = F.unhex(F.md5(F.concat_ws(":", host_key, text)))
    texts = docs.select(
        doc_hash.alias("document"), host_key.alias("host"), text.alias("text")
    )
    hashed = materialize(_hash_lines(texts))
    key_col = temp_column_name()
    length_col = temp_column_name()
    boilerplate_col = temp_column_name()
    join_key = F.hex("document").alias(key_col)
    boilerplate = _find_boilerplate(hashed, limits).select(
        join_key, F.struct("places", "chars").alias(boilerplate_col)
    )
    hot_keys = detect_hot_keys(
        hashed.select(join_key, "copies"), key_col, counted_as="copies"
    )
    removed_indices = F.coalesce(F.col(boilerplate_col)["places"], F.array())

    with_stats = with_struct_fields(docs, text_statistics(text), *STATISTIC_COLUMNS)
    keyed = with_stats.withColumns(
        {key_col: F.hex(doc_hash), length_col: F.length(text)}
    )
    removed_chars = F.coalesce(F.col(boilerplate_col)["chars"], F.lit(0))
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col(
        "n_words"
    )
    failed = (F.col("n_words") < limits.min_words) | too_repetitive
    too_much_removed = removed_chars > limits.max_removed_share * F.coalesce(
        length_col, F.lit(0)
    )
    output_columns = {
        "base_failed": failed,
        "kept": ~failed & ~too_much_removed,
        "n_removed_lines": F.size(removed_indices).cast("bigint"),
        "n_removed_chars": removed_chars,
        "clean_text": F.when(removed_chars == 0, text).otherwise(
            _remove_lines(text, removed_indices)
        ),
    }
    joined = join_with_salting(
        keyed, boilerplate, key_col, "left", ["doc_id"], hot_keys
    )
    return joined.withColumns(output_columns).drop(boilerplate_col, key_col, length_col)


def normalise_line(line: Column) -> Column:
    """Reduce a line to lowercase letters, with 0 replacing each number (such as a date or counter)."""
    numbers_masked = F.regexp_replace(line, r"\p{N}+", "0")
    return F.lower(F.regexp_replace(numbers_masked, r"[^\p{L}0]+", ""))


def text_statistics(text: Column) -> Column:
    fields = ", ".join(f"{name}: bigint" for name in STATISTIC_COLUMNS)
    return map_texts(text, _compute_statistics, f"struct<{fields}>")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the ``host``, number of ``copies`` and hashed ``lines`` of each distinct document."""

    def build_line_entry(line: Column, index: Column) -> Column:
        normalised = normalise_line(line)
        return F.struct(
            let(
                normalised, lambda value: F.when(value != "", F.xxhash64("host", value))
            ).alias("line"),
            index.alias("place"),
            F.length(line).alias("chars"),
        )

    line_entries = F.transform(F.split("text", "\n"), build_line_entry)
    lines = F.filter(line_entries, lambda entry: entry["line"].isNotNull()).alias(
        "lines"
    )
    grouped = texts.select("document", "host", lines).groupBy("document", "host")
    return grouped.agg(F.count("*").alias("copies"), F.first("lines").alias("lines"))


def _find_boilerplate(hashed: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return boilerplate line indices (``places``) and total ``chars`` per affected document."""
    host_sizes = hashed.groupBy("host").agg(F.count("*").alias("host_documents"))
    repeated_lines = materialize(
        hashed.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") > limits.max_documents)
    )
    frequent_lines = join_with_salting(
        repeated_lines, host_sizes, "host", "inner", ["line"]
    ).where(F.col("documents") > limits.max_host_share * F.col("host_documents"))
    all_lines = hashed.select("document", F.inline("lines"))
    boilerplate_hashes = materialize(frequent_lines.select("line"))
    boilerplate_lines = join_with_salting(
        all_lines, boilerplate_hashes, "line", "left_semi", ["document"]
    )
    return boilerplate_lines.groupBy("document").agg(
        F.collect_list("place").alias("places"), F.sum("chars").alias("chars")
    )


def _remove_lines(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
        return F.array_join(F.transform(remaining, lambda index: lines[index]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    encoded = to_utf8_bytes(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return to_struct_array(
        n_words=words.counts,
        word_chars=words.sum_per_text(word_lengths),
        n_symbols=np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded], "i8"
        ),
        n_dup_lines=np.array([_count_duplicate_lines(text) for text in encoded], "i8"),
        n_repeat_words=words.sum_per_text(_repeated_ngram_mask(words)),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    ngrams = Shingles(words, REPEAT_NGRAM_SIZE)
    ngram_text_keys = pd.Series(ngrams.ids() * len(words.counts) + ngrams.owners)
    starts = ngrams.first_words()[ngram_text_keys.duplicated(keep=False).to_numpy()]
    mask = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        mask[starts + offset] = True
    return mask
