"""Detect and redact PII in a single projection of Spark built-ins, without a shuffle.

Regular expressions find candidate spans, validators check them and context words adjust their
score. Spans are reported in code points. They also carry byte offsets, because Spark can slice
binary data in constant time but has to scan a string from the start.
"""

from collections.abc import Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import let, prefix_scan, with_derived_columns
from wakeline.llm.pii_rules import RECOGNIZERS, Recognizer

CONTEXT_BYTES_BEFORE = 40
CONTEXT_BYTES_AFTER = 20
CONTEXT_WEIGHT = 0.35


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text`` to a DataFrame with a ``text`` column.

    A span is ``(kind, start, end, score)`` with an exclusive end. Spans are sorted by start, then
    by recognizer order. Each kind yields its leftmost non-overlapping matches. Unless its kind is
    always reported, a span must reach ``min_score`` and must not be nested in an earlier span.
    Redaction replaces overlapping spans with a single tag such as ``[EMAIL]``.

    Rows, including duplicates, are processed independently and without truncation. A null or empty
    text has no spans and is returned unchanged. Existing output columns are overwritten; other
    columns are preserved.
    """
    text = F.col("text").cast("string")
    text_bytes = text.cast("binary")

    def build_output_columns(spans: Column) -> dict[str, Column]:
        output_fields = ("kind", "start", "end", "score")
        redacted = let(text_bytes, lambda data: _redact(data, spans))
        return {
            "pii_spans": F.transform(
                spans, lambda s: F.struct(*(s[n].alias(n) for n in output_fields))
            ),
            "redacted_text": F.when(F.size(spans) == 0, text).otherwise(redacted),
        }

    def find_prefiltered_spans(prefilter: str) -> Column:
        rules = [
            (i, rule) for i, rule in enumerate(recognizers) if rule.needs == prefilter
        ]
        spans = let(
            text_bytes,
            lambda data: F.concat(
                *(_find_spans(text, data, *entry) for entry in rules)
            ),
        )
        return F.when(text.rlike(prefilter), spans)

    span_arrays = [
        find_prefiltered_spans(regex)
        for regex in dict.fromkeys(rule.needs for rule in recognizers)
    ]
    candidates = F.flatten(F.array_compact(F.array(*span_arrays)))
    accepted = F.filter(
        candidates, lambda span: span["always"] | (span["score"] >= min_score)
    )
    return with_derived_columns(
        docs, let(F.sort_array(accepted), _drop_nested_spans), build_output_columns
    )


def _find_spans(
    text: Column, text_bytes: Column, rule_index: int, rule: Recognizer
) -> Column:
    """Return the rule's valid matches, with offsets from prefix sums of gap and match lengths."""

    def get_end_offsets(segments: Column, length_fn) -> Column:
        return prefix_scan(
            F.transform(
                segments, lambda s: length_fn(s["gap"]) + length_fn(s["match"])
            ),
            add,
        )

    def locate_matches(segments: Column) -> Column:
        return F.arrays_zip(
            segments["match"].alias("match"),
            get_end_offsets(segments, F.length).alias("end"),
            get_end_offsets(segments, F.octet_length).alias("byte_end"),
        )

    def is_valid_match(candidate: Column) -> Column:
        is_valid = rule.confirm(candidate["match"]) if rule.confirm else F.lit(True)
        return F.when(candidate["match"].isNotNull(), is_valid)

    def build_span(candidate: Column) -> Column:
        byte_start = candidate["byte_end"] - F.octet_length(candidate["match"])
        return F.struct(
            (candidate["end"] - F.length(candidate["match"])).alias("start"),
            F.lit(rule_index).alias("order"),
            candidate["end"].alias("end"),
            byte_start.alias("byte_start"),
            candidate["byte_end"].alias("byte_end"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.always).alias("always"),
            _score_span(text_bytes, byte_start, candidate["byte_end"], rule).alias(
                "score"
            ),
        )

    segments = F.zip_with(
        F.split(text, rule.pattern),
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )
    return F.transform(
        F.filter(let(segments, locate_matches), is_valid_match), build_span
    )


def _score_span(
    text_bytes: Column, start: Column, end: Column, rule: Recognizer
) -> Column:
    before = _slice_bytes(
        text_bytes, F.greatest(start - CONTEXT_BYTES_BEFORE, F.lit(0)), start
    )
    context = F.concat_ws(
        " ", before, _slice_bytes(text_bytes, end, end + CONTEXT_BYTES_AFTER)
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    score = rule.score + CONTEXT_WEIGHT * (
        has_keyword(rule.supporting) - has_keyword(rule.opposing)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _slice_bytes(text_bytes: Column, start: Column, end: Column) -> Column:
    return F.substring(text_bytes, start + 1, end - start).cast("string")


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``byte_end`` of the spans before each span, then the overall maximum."""
    return prefix_scan(F.array_prepend(spans["byte_end"], 0), F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: s["always"] | (s["byte_end"] > max_ends[i])
        ),
    )


def _redact(text_bytes: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def render_gap_and_tag(span: Column, index: Column) -> Column:
            gap = _slice_bytes(text_bytes, max_ends[index], span["byte_start"])
            tagged = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["byte_start"] >= max_ends[index], tagged)

        tail = _slice_bytes(
            text_bytes, F.element_at(max_ends, -1), F.length(text_bytes)
        )
        return F.concat(F.array_join(F.transform(spans, render_gap_and_tag), ""), tail)

    return let(_running_max_end(spans), build_redacted_text)
