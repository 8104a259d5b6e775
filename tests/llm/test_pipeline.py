from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fibregrade.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, document_table, documents, generate_text
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.support import collect_sorted


def test_all_stages_handle_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(0)
    bodies = [generate_text(rng, 100) for _ in range(14)]
    rows = [
        {"text": f"Accept cookies\n{bodies[n]}", "source": "ab"[n % 2]}
        for n in range(14)
    ]
    rows[13]["doc_id"] = None
    near_duplicate = {"text": bodies[0] + " more", "source": "a"}
    # A very long document, deliberately corrupted for this test.
    spam = {"text": "$$$ ".join(generate_text(rng, 150_000).split())}
    rows += [near_duplicate, {**rows[1], "doc_id": 1}, spam, *EDGE_CASE_TEXTS]
    colliding_columns = dict.fromkeys(
        ["row", "kept", "n_lines", "id", "copies", "token_ids"], F.lit("mine")
    )
    docs_df = source_df = documents(spark, rows).withColumns(colliding_columns)

    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        results.append(docs_df.collect())
    filtered, stripped, deduped, mixed, tokenized = results

    body_by_id = dict(zip([*range(13), None], bodies))
    assert Counter(row.doc_id for row in filtered) == Counter([*body_by_id, 14, 1])
    assert {row.text for row in stripped} == {*bodies, near_duplicate["text"]}
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "mine" for row in stripped
    )
    assert Counter(row.doc_id for row in deduped) == Counter(list(body_by_id))
    assert Counter(row.source for row in mixed) == {"a": 10, "b": 4}
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.token_ids == REFERENCE_TOKENIZER.encode(body_by_id[row.doc_id])
        for row in tokenized
    )
    assert all(row.lossless for row in tokenized)


def test_drops_documents_containing_only_common_lines(spark):
    docs_df = documents(spark, [*["menu\n "] * 9, "menu\nown", " "])
    stripped_df = corpus_pipeline.strip_common_lines(spark, docs_df, "")
    assert collect_sorted(stripped_df, "doc_id", "text", "n_chars") == [
        (9, "own", 3),
        (10, " ", 1),
    ]


def test_downstream_stages_handle_all_null_row(spark):
    docs_df = documents(spark, [{"doc_id": None}, "word"])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert {row.doc_id for row in stage(spark, docs_df, "").collect()} == {None, 1}


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    pq.write_table(document_table([]), tmp_path / "documents.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    assert result_df.collect() == []


def test_rerun_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, capsys):
    def filter_stage(spark, docs_df, sf_dir):
        return docs_df.filter(F.col("doc_id") > 0)

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter(F.raise_error("stopped on purpose").isNull())

    def noop_stage(spark, docs_df, sf_dir):
        return docs_df

    pq.write_table(document_table(["a", "b", "c"]), tmp_path / "documents.parquet")
    paths = [str(tmp_path), str(tmp_path / "output")]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", filter_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, *paths)
    assert not (tmp_path / "output" / "second").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", noop_stage)]
    )
    corpus_pipeline.main(paths)
    assert capsys.readouterr().out.splitlines() == ["first 2", "second 2"]


def test_rejects_output_dir_with_unrelated_files_or_from_different_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    pq.write_table(document_table(["a"]), tmp_path / "documents.parquet")
    with pytest.raises(FileExistsError, match="neither empty"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))

    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
    pq.write_table(document_table(["a", "b"]), tmp_path / "documents.parquet")
    with pytest.raises(FileExistsError, match="other documents"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "output"))
