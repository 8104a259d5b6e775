"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage reads the full output of the previous one. Every stage except the last preserves its
input columns, regardless of their names, and empty input produces empty output. See each operator's
docstring for how it handles nulls, ties and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.llm import line_dedup, mixing, near_dedup, piece_codec, quality
from fibregrade.llm.queries import SOURCE_WEIGHTS, read_table
from fibregrade.llm.text import WORD_PATTERN
from fibregrade.session import create_session
from fibregrade.sources import files
from fibregrade.sources.scratch import scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts."""
    return quality.drop_low_quality(docs)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`.

    Documents left with no words are dropped, as they have nothing to train on. Texts that were
    already null or blank pass through unchanged.
    """
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = line_dedup.drop_common_lines(
        docs.select("doc_id", "text", row_without_text)
    )
    row = F.col("row").withField("text", F.col("text"))
    row = row.withField("n_chars", F.length("text").cast("long"))
    became_empty = (F.col("n_dropped") > 0) & ~F.col("text").rlike(WORD_PATTERN)
    return cleaned.filter(~became_empty).select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% overlap of five-word shingles).

    Rows with no words or no id are not clustered and are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source by its weight. A document sampled twice gives two rows."""
    return mixing.Mixer(SOURCE_WEIGHTS).mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with `token_ids` and flag whether they decode losslessly.

    Null or empty text has no tokens. Input columns other than id, language and source are dropped.
    """
    return piece_codec.round_trip(docs).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def _fingerprint(docs: DataFrame) -> str:
    """Hash the path, size and modification time of every file that holds rows of the table."""
    meta = docs.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        meta["file_path"], meta["file_size"], meta["file_modification_time"]
    )
    return str(
        docs.select(file_hash.alias("stamp"))
        .distinct()
        .agg(F.bit_xor("stamp"))
        .first()[0]
    )


def _bind_output_to_input(
    spark: SparkSession, output_dir: str, docs: DataFrame
) -> None:
    """Record or verify the input fingerprint, so a rerun cannot reuse stages from other data."""
    marker_path = f"{output_dir}/_input"
    fingerprint = _fingerprint(docs)
    if not files.exists(spark, marker_path):
        if files.list_names(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} is neither empty nor an output of the pipeline"
            )
        files.create_text(spark, marker_path, fingerprint)
    elif files.read_text(spark, marker_path) != fingerprint:
        raise FileExistsError(
            f"{output_dir} was made from other documents; name a new folder"
        )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each result as Parquet to `<output_dir>/<stage>`.

    Each result is moved into place once complete, and a rerun resumes after the last completed
    stage. An output built from different documents is rejected. Without `output_dir`, results are
    stored in the shared checkpoint folder until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or scratch_folder(spark, "corpus")
    _bind_output_to_input(spark, output_dir, docs)
    for name, stage in STAGES:
        stage_path = f"{output_dir}/{name}"
        if not files.exists(spark, stage_path):
            temp_dir = files.TemporaryFolder(spark, output_dir, f"_{name}")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(f"{temp_dir.path}/{name}")
            files.move(spark, f"{temp_dir.path}/{name}", stage_path)
            temp_dir.remove()
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sources", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, or that of a run to continue")
    args = parser.parse_args(argv)
    spark = create_session()
    run(spark, args.sources, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()
