"""Tests for the corpus pipeline stages. All personal data is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, frame
from wakeline.session import materialize

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "en"
) -> tuple:
    return doc_id, text, lang, None, len(text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    languages = ["en"] * 8 + ["de", "fr"]
    rows = [
        make_document(n, generate_text(100, n, languages[n % 10]), languages[n % 10])
        for n in range(400)
    ]
    rows += [
        make_document(400 + n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], "漢字かな"])
    ]
    rows += [
        make_document(500, apply_random_edits(rows[0][1], 1, 0)),
        make_document(501, rows[1][1]),
        rows[2],
    ]
    rows += [make_document(600, f"{generate_text(50, 'mail', 'de')} a@b.example", "de")]
    rows += [make_document(None, generate_text(3000, "long"))]
    docs = with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, rows), "score", "row", "rate", "kept", "length"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(n, 1) for n in range(200)] + [(None, 0), (1, 1), (2, None)]
    frame(spark, LABELS_SCHEMA, labels).write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def after(spark, folder) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = {"input": docs.collect()}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def get_dropped_ids(
    stage_outputs: dict[str, list], from_stage: str, to_stage: str
) -> list[int]:
    return sorted(
        row[0]
        for row in (
            to_multiset(stage_outputs[from_stage])
            - to_multiset(stage_outputs[to_stage])
        ).elements()
    )


def test_each_cleaning_stage_changes_only_targeted_documents(after):
    assert get_dropped_ids(after, "input", "language_id") == [400, 401, 402, 403]
    assert get_dropped_ids(after, "language_id", "near_dedup") == [2, 500, 501]
    assert (
        get_dropped_ids(after, "near_dedup", "pii")
        == get_dropped_ids(after, "pii", "near_dedup")
        == [600]
    )
    (redacted,) = (row for row in after["pii"] if row.doc_id == 600)
    assert redacted.text.endswith(" [EMAIL]") and redacted.n_chars == len(redacted.text)


def test_mixing_downsamples_largest_domain_and_packing_keeps_all_documents(after):
    assert not to_multiset(after["mixing"]) - to_multiset(after["pii"])
    languages = [row.lang for row in after["mixing"]]
    assert languages.count("en") < 200 and min(map(languages.count, ("de", "fr"))) > 28
    packed_doc_ids = [(row.doc_id,) for row in after["packing"] if row.piece == 0]
    assert to_multiset(packed_doc_ids) == to_multiset(
        (row.doc_id,) for row in after["mixing"]
    )
    assert all(row.offset + len(row.ids) <= 4096 for row in after["packing"])


def test_language_filter_without_labels_drops_only_texts_without_letters(spark, folder):
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(n, text, None) for n, text in enumerate(["é", "12", None])],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert to_multiset(filtered_df.select("text")) == to_multiset([("é",)])


def test_job_resumes_from_failed_stage(folder, tmp_path, monkeypatch, capsys):
    input_counts = []

    def flaky_filter_stage(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise OSError("made-up crash")
        return docs.where(f"doc_id < {100 if len(input_counts) == 1 else 50}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", flaky_filter_stage), ("second", flaky_filter_stage)],
    )
    argv = ["--corpus", folder, "--out", str(tmp_path)]
    with pytest.raises(OSError):
        corpus_pipeline.main(argv)
    for _ in range(2):
        corpus_pipeline.main(argv)
        assert capsys.readouterr().out == "first: 101 rows\nsecond: 51 rows\n"
    assert input_counts[1:] == [101, 101]


def test_rejects_checkpoints_from_different_corpus(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("same", lambda spark, docs, sf_dir: docs)]
    )
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/out")
    with pytest.raises(ValueError, match="holds results for"):
        corpus_pipeline.run_with_checkpoints(spark, folder, f"{tmp_path}/out")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, LABELS_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
