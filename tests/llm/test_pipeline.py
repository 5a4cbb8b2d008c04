"""End-to-end tests that each pipeline stage affects the packed sequences. All texts and secrets are synthetic."""

import zlib

import pytest

import corpus_pipeline
from cartilha.llm.queries import WORD_TOKENIZER
from cartilha.llm.tasks import stored
from cartilha.sources.parquet import read_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    library_ids,
    random_text,
    pack_token_ids,
)


def test_each_stage_takes_effect_and_preserves_schema(spark):
    clean_text = random_text(11, 600)
    footer = "All rights reserved by the made-up publisher"
    rows = [
        (10, f"{clean_text}\n{footer}."),
        (11, f"{random_text(12, 80)}\n{footer}!"),
        (12, clean_text.replace(" ", "  ")),
        (13, f"{random_text(13, 40)} password=hunter22 {random_text(14, 40)}"),
        (14, " | ".join(random_text(15, 80).split())),
        (15, clean_text.replace(" ", "\t")),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCUMENTS).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        rows_by_stage[name] = [(row.doc_id, row.text) for row in docs.collect()]

    assert {doc_id for doc_id, _ in rows_by_stage["quality_rules"]} == {
        None,
        1,
        6,
        10,
        11,
        12,
        13,
        15,
    }
    assert {rows[0], (11, random_text(12, 80))} < set(rows_by_stage["line_dedup"])
    assert (
        rows[5] in rows_by_stage["line_dedup"]
        and rows[5] not in rows_by_stage["simhash_near_dedup"]
    )
    assert rows_by_stage["simhash_near_dedup"].count(EDGE_CASE_DOCUMENTS[0]) == 1
    assert (
        13,
        f"{random_text(13, 40)} [SECRET] {random_text(14, 40)}",
    ) in rows_by_stage["secret_scans"]

    expected = []
    for doc_id, text in rows_by_stage["secret_scans"]:
        ids = [*library_ids(WORD_TOKENIZER, text), 0]
        pieces = [
            pack_token_ids(ids[start : start + 2048])
            for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, piece_index, tokens, zlib.crc32(tokens))
            for piece_index, tokens in enumerate(pieces)
        ]
    assert_rows_equal(
        corpus_pipeline.pack(spark, docs, "").select(
            "doc_id", "piece", "tokens", "ids_crc32"
        ),
        expected,
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])


def test_interrupted_run_resumes_after_last_committed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "stages")
    text = random_text(16, 40)
    documents(spark, [(1, f"{text} token=hunter22"), (2, "short")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 0, 'stopped while writing') IS NULL")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", corpus_pipeline.filter_by_quality), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.run_into(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", corpus_pipeline.redact)],
    )
    for result in (
        corpus_pipeline.run_into(spark, data_dir, output_dir),
        read_table(spark, f"{output_dir}/second"),
    ):
        assert_rows_equal(result.select("doc_id", "text"), [(1, f"{text} [SECRET]")])


def test_rejects_output_dir_not_built_from_same_input(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "stages")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    documents(spark, [(1, "one")]).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run_into(spark, data_dir, output_dir)
    documents(spark, [(2, "two")]).write.mode("append").parquet(
        f"{data_dir}/documents.parquet"
    )
    for existing_dir in (output_dir, data_dir):
        with pytest.raises(FileExistsError):
            corpus_pipeline.run_into(spark, data_dir, existing_dir)
