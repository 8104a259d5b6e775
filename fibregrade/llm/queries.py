"""Compact report queries that apply each corpus operator to a full table in a source directory.

Texts and token ids are reported as SHA-256 digests so that two runs can be compared row by row.
Reports that can be fully expressed in SQL are followed by the equivalent DuckDB query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibregrade.llm import (
    languages,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    piece_codec,
    quality,
    token_counts,
    top_k,
    url_filter,
)

# License names whose exact matches are counted separately.
LICENSE_NAMES = ("mit license", "apache license", "general public license")
SOURCE_WEIGHTS = mixing.cycling_weights(5, 2, 1)
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's token count and digests of its SentencePiece ids and decoded text."""
    return piece_codec.round_trip(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's exact matches of `LICENSE_NAMES` and the labels of all its notices.

    `score` is the normalised edit similarity of the best-matching notice, or 0 if there is none.
    """

    def join_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    notices, base = F.col("notices"), F.col("base")
    exact_matches = F.filter(
        notices, lambda n: (n["edits"] == 0) & n["phrase"].isin(*LICENSE_NAMES)
    )
    similarities = F.transform(
        notices, lambda n: 1 - n["edits"] / F.length(n["phrase"])
    )
    notices_df = licenses.find_notices(read_table(spark, source_dir, "documents"))
    return notices_df.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["word"]).alias("first_word"),
        F.array_max(base["word"]).alias("last_word"),
        join_labels(base).alias("base_labels"),
        join_labels(notices).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 20 nearest neighbours of every twentieth embedding by quantised inner product."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", top_k.quantize(F.col("embedding"), scale=64)
    )
    return top_k.top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.levels, v.levels)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    docs = read_table(spark, source_dir, "documents").withColumn("held_out", held_out)
    model = languages.train_language_model(docs.filter(~F.col("held_out")))
    predictions_df = languages.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's quality verdict, its main signals and the rules it failed."""
    return quality.assess_quality(read_table(spark, source_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
        F.array_join("objections", ",").alias("objections"),
    )


def common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report line counts and a text digest after dropping lines shared by ten or more documents."""
    cleaned_df = line_dedup.drop_common_lines(
        read_table(spark, source_dir, "documents")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


COMMON_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS common
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT common), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def duplicate_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles at 80% Jaccard similarity."""
    similarity = near_dedup.JaccardSimilarity(shingle_words=4, min_percent=80)
    return near_dedup.near_duplicates(
        read_table(spark, source_dir, "documents"), similarity
    )


DUPLICATE_FAMILIES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(total - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a mix the size of the corpus."""
    plan = mixing.Mixer(SOURCE_WEIGHTS).plan(read_table(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    classified_df = url_filter.classify_urls(
        read_table(spark, source_dir, "pages"), rules
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT *, split_part(rule, '/', 1) AS rule_host, rule[strpos(rule, '/'):] AS rule_path
    FROM (VALUES {", ".join(map(repr, URL_RULES))}) AS listed(verdict, rule)
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, if(host = '', 'block', 'allow')) AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def token_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
