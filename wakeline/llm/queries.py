"""Predefined queries that run the operators on a corpus directory with production parameters.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality) for a subset of the documents, and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.archives.reader import read_index, read_records, resolve_revisits
from wakeline.llm.archives.writer import write_packages
from wakeline.llm.domains import DomainModel, train_domain_model, predict_domains
from wakeline.llm.language import identify_language, train_language_profiles
from wakeline.llm.mixing import mix_to_weights
from wakeline.llm.near_duplicates import find_near_duplicates
from wakeline.llm.packing import pack_chunks
from wakeline.llm.pii import detect_pii
from wakeline.llm.pii_rules import RECOGNIZERS
from wakeline.llm.quality import STATISTIC_COLUMNS, apply_quality_rules
from wakeline.llm.repeats import remove_duplicate_substrings
from wakeline.llm.sketches import Sketcher
from wakeline.llm.tokens import tokenize_and_chunk
from wakeline.session import create_scratch_folder, repartition_if_small
from wakeline.sources.folder import Folder, literal_path

# Target mixture: high-quality text by language, plus "noisy" for low-quality text in any language.
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.18, "fr": 0.18, "es": 0.11, "noisy": 0.05}
LABELLED_SAMPLE_SIZE = 5000

# A single file up to this size may be one row group, which only one task could read.
_ONE_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it by its id (the first column) if it is small."""
    df = spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))
    file_size = Folder(spark, data_dir).file_size(f"{name}.parquet")
    return repartition_if_small(df, file_size or 0, df.columns[0], _ONE_ROW_GROUP_BYTES)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII ``spans``, formatted as ``kind:start:end``.

    The kinds that are always reported are also counted, and their spans hashed as ``base_sha256``.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in RECOGNIZERS if rule.always]
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its position in a packed 4096-token sequence."""
    return pack_chunks(
        tokenize_and_chunk(read_table(spark, data_dir, "documents"), keep_ids=False)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality rule results and amount of source boilerplate."""
    evaluated = apply_quality_rules(read_table(spark, data_dir, "documents"))
    result_columns = ("base_failed", "kept", "n_removed_lines", "n_removed_chars")
    return evaluated.select("doc_id", *STATISTIC_COLUMNS, *result_columns)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_language(
        docs, train_language_profiles(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% Jaccard similarity of 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, Sketcher(width=3, percent=85))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes; return per-document counts and an output hash."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages with deduplicated payloads and list the records in the packages."""
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(pages, create_scratch_folder(spark, "archive"))
    return resolve_revisits(read_records(read_index(packages))).selectExpr(
        "bigint(page_id) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies for ``DOMAIN_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    model = train_domain_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    scored = predict_domains(docs, model).select(
        "doc_id", "source", "n_tokens", "posteriors"
    )
    mixture = mix_to_weights(
        scored, [DOMAIN_WEIGHTS[domain] for domain in model.domains]
    )
    posteriors = [
        F.col("posteriors")[i].alias(f"p_{name}")
        for i, name in enumerate(model.domains)
    ]
    return mixture.rows.select(
        "doc_id", "source", "n_tokens", "rate", "copies", *posteriors
    )


def train_domain_model_from_labels(
    docs: DataFrame, labels: DataFrame, sample_size: int = LABELLED_SAMPLE_SIZE
) -> DomainModel:
    """Train the ``DOMAIN_WEIGHTS`` classifier on a deterministic sample of labelled documents."""
    sample = labels.select("doc_id", "quality").dropna()
    sample = sample.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_size)
    labelled = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")
    domain = F.when(F.col("quality") == 0, "noisy").otherwise(F.col("lang"))
    return train_domain_model(
        labelled.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )
