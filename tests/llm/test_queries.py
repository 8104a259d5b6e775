"""Test full-table reports on sample data against reference SQL, labels and plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

from fibregrade.llm import queries
from tests.llm.support import lower_ascii, split_words
from tests.llm.test_licenses import WORD
from tests.llm.test_pieces import REFERENCE_TOKENIZER
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def folder(sources) -> str:
    return sources["sample"]


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "common_lines", "duplicate_families", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, folder)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted(result_df), expected.fetchall())


def test_token_reports_match_sentencepiece(spark, folder, texts):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    encoded = dict(zip(texts, REFERENCE_TOKENIZER.encode(list(texts.values()))))
    assert collect_sorted(queries.piece_round_trip(spark, folder)) == [
        (
            doc_id,
            len(ids),
            hash_text(",".join(map(str, ids))),
            hash_text(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert collect_sorted(queries.token_lengths(spark, folder)) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 4096)
        for doc_id, ids in encoded.items()
    ]


def test_exact_license_names_match_brute_force_search(spark, folder, texts):
    label_by_name = dict(zip(queries.LICENSE_NAMES, ("mit", "apache", "gpl")))
    rows = queries.license_notices(spark, folder).collect()
    for row in rows:
        words = WORD.findall(lower_ascii(texts[row.doc_id]))
        ngrams = (
            (n, " ".join(words[n : n + k])) for n in range(len(words)) for k in (2, 3)
        )
        matches = {
            n: label_by_name[ngram] for n, ngram in ngrams if ngram in label_by_name
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = sorted(set(matches.values()))
        assert row[1:6] == (len(words), len(matches), *match_bounds, ",".join(labels))
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert len(rows) == len(texts) and any(row.n_base for row in rows)


def test_language_detection_accuracy_on_held_out_documents(spark, folder):
    labels_df = queries.read_table(spark, folder, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_quality_predictions_match_unseen_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    rows = queries.quality_verdicts(spark, folder).join(labels_df, "doc_id").collect()
    for label in (0, 1):
        predictions = [
            row.kept for row in rows if row.quality == label and not row.base_failed
        ]
        assert sum(predictions) / len(predictions) == pytest.approx(label, abs=0.02)


def test_source_mix_matches_corpus_size_and_per_source_targets(spark, folder, texts):
    mix_df = queries.source_mix(spark, folder)
    mix_pdf = mix_df.join(
        queries.read_table(spark, folder, "documents"), "doc_id"
    ).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        n: len(split_words(text)) for n, text in texts.items()
    }
    by_source = mix_pdf.groupby("source").agg({"taken": "sum", "target": "max"})
    assert by_source.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        by_source.taken - by_source.target
    ).abs().max() <= 0.001 * by_source.target.min()
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
