"""Remove boilerplate lines shared by many documents, using only built-in Spark functions.

Lines are shuffled as 128-bit hashes with their positions. Full texts are shuffled at most once,
to join them with the positions to drop, and are then rebuilt within each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.llm.frames import left_join_as_struct, quoted_col, unique_column_name
from fibregrade.llm.text import ASCII_WHITESPACE, lower_ascii
from fibregrade.operators.combine import skew_safe_join
from fibregrade.sources.scratch import materialize


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_key_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines whose deduplication key occurs in at least `min_documents` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace, with A to Z
    lowercased. Lines with keys shorter than `min_key_length` code points are never removed. The
    remaining lines keep their content and order. Adds `n_lines`, the original line count, and
    `n_dropped`, the number of lines removed.

    All rows are preserved. A null or empty text counts as one empty line and is left unchanged. A
    text with all its lines removed becomes empty. Rows with the same id and text (null-safe) count
    as one document. Other columns pass through, but existing `n_lines` and `n_dropped` columns are
    replaced.
    """
    text = quoted_col(text_column)
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    doc_key = F.struct(
        quoted_col(id_column).alias("id"), F.xxhash64(text).alias("version")
    )

    trimmed_line = F.btrim("line", F.lit(ASCII_WHITESPACE))
    line_hashes = materialize(
        docs.select(doc_key.alias("key"), lines.alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", trimmed_line)
        .filter(F.length("line") >= min_key_length)
        .select(
            "key.*",
            "position",
            F.unhex(F.md5(lower_ascii(F.col("line")))).alias("hash"),
        )
    )

    # Both aggregations combine map-side, so a line found in every document is not a hot key.
    doc_frequencies = (
        line_hashes.select("hash", "id", "version").distinct().groupBy("hash").count()
    )
    common_hashes = doc_frequencies.filter(F.col("count") >= min_documents).select(
        "hash"
    )
    drops_by_doc = (
        skew_safe_join(line_hashes, common_hashes, "hash", how="left_semi")
        .groupBy(F.struct("id", "version").alias("key"))
        .agg(F.collect_set("position").alias("positions"))
    )

    drops_column = unique_column_name(docs, "loss")
    lines_column = unique_column_name(docs, "lines")
    dropped_positions = F.coalesce(quoted_col(drops_column)["positions"], F.array())
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_column) - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_column, position)),
        "\n",
    )
    output_columns = {
        text_column: F.when(quoted_col(drops_column).isNull(), text).otherwise(
            cleaned_text
        ),
        "n_lines": F.size(lines_column).cast("long"),
        "n_dropped": F.size(dropped_positions).cast("long"),
    }
    # Without the explode, a downstream filter on the text would split it again for every line.
    docs_with_lines = left_join_as_struct(
        docs, doc_key, drops_by_doc, drops_column
    ).withColumn(lines_column, F.explode(F.array(lines)))
    return docs_with_lines.withColumns(output_columns).drop(drops_column, lines_column)
