"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages but the last preserve the input columns, including
any extra ones, and empty input produces empty output. See ``wakeline.llm`` for the algorithms and
their edge-case behavior.

Run as a job: ``spark-submit corpus_pipeline.py --corpus /data/corpus --out /data/prepared``.
"""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.domains import predict_domains
from wakeline.llm.language import identify_language, train_language_profiles
from wakeline.llm.mixing import mix_to_weights
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.packing import pack_chunks
from wakeline.llm.pii import detect_pii
from wakeline.llm.queries import (
    DOMAIN_WEIGHTS,
    train_domain_model_from_labels,
    read_table,
)
from wakeline.llm.sketches import Sketcher
from wakeline.llm.tokens import tokenize_and_chunk
from wakeline.session import build_session, create_scratch_folder, scratch_scope
from wakeline.sources.folder import Folder, ManagedFolder, literal_path

# Below this score, most of a text's frequent n-grams are absent from every language profile.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no language profile.

    Profiles are trained on the rows that have a language label. If there are none, every text
    containing a letter is kept.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def filter_by_language_score(df: DataFrame) -> DataFrame:
        return identify_language(df, profiles).where(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )

    return _select_rows(docs, filter_by_language_score)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group.

    Documents match at 80% or higher similarity of five-word shingles. Exact duplicate rows are
    kept once. Rows with no words or a null ID never match other documents.
    """
    return drop_near_duplicates(docs, Sketcher(width=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII are unchanged."""
    pii_df = detect_pii(_nest_input_row(docs))
    row = F.col("row").withField("text", F.col("redacted_text"))
    if "n_chars" in docs.columns:
        has_no_pii = F.size("pii_spans") == 0
        n_chars = F.when(has_no_pii, F.col("row.n_chars")).otherwise(
            F.length("redacted_text")
        )
        row = row.withField("n_chars", n_chars)
    return pii_df.select(row.alias("row")).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents without replacement to match ``DOMAIN_WEIGHTS``.

    The classifier is trained on the documents listed in the corpus's ``labels`` table; if there
    are none, all rows are kept. Null or empty text gets a uniform domain distribution. Duplicate
    rows are either all kept or all dropped.
    """
    model = train_domain_model_from_labels(docs, read_table(spark, sf_dir, "labels"))
    weights = [DOMAIN_WEIGHTS[domain] for domain in model.domains]

    def sample_by_domain(df: DataFrame) -> DataFrame:
        scored_df = predict_domains(df, model).drop("text")
        return mix_to_weights(scored_df, weights, max_rate=1).sample()

    return _select_rows(docs, sample_by_domain)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, then pack the chunks into 4096-token sequences.

    Return one row per chunk, with its token ``ids`` and its position in a sequence. Null or empty
    text produces only an end token, and duplicate rows are packed separately.
    """
    return pack_chunks(tokenize_and_chunk(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet."""
    return run_with_checkpoints(
        spark, sf_dir, create_scratch_folder(spark, "pipeline")
    )[STAGES[-1][0]]


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Run the pipeline with checkpoints under ``out_dir`` and return the outputs by stage name.

    A completed stage records its Parquet directory in a ``<stage>.json`` manifest. Later calls
    resume after the last completed stage, so a failed job reruns at most one stage. Use a new
    ``out_dir`` if the documents change. Raises ``ValueError`` if ``out_dir`` holds checkpoints
    from a different corpus directory.
    """
    output_folder = Folder(spark, out_dir)
    corpus_path = Folder(spark, sf_dir).path
    df = read_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        manifest_name = f"{name}.json"
        if not output_folder.exists(manifest_name):
            attempt_folder = ManagedFolder(output_folder, name)
            with scratch_scope(spark):
                stage(spark, df, sf_dir).write.parquet(attempt_folder.path)
            output_folder.publish(
                manifest_name,
                json.dumps(
                    {"corpus": corpus_path, "folder": attempt_folder.name}
                ).encode(),
            )
        manifest = json.loads(output_folder.read_text(manifest_name))
        if manifest["corpus"] != corpus_path:
            raise ValueError(
                f"{output_folder.path} holds results for {manifest['corpus']}"
            )
        df = results[name] = spark.read.parquet(
            literal_path(f"{output_folder.path}/{manifest['folder']}")
        )
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--corpus", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    for name, df in run_with_checkpoints(
        build_session(), args.corpus, args.out
    ).items():
        print(f"{name}: {df.count()} rows")


def _nest_input_row(docs: DataFrame) -> DataFrame:
    """Select operator inputs and nest all columns in ``row`` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _select_rows(
    docs: DataFrame, selector: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return selector(_nest_input_row(docs)).select("row.*")


if __name__ == "__main__":
    main()
