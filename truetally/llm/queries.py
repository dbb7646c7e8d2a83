"""Named queries for the corpus operators, each taking a SparkSession and a data directory.

Each query runs its operator over a full table and reports digests in place of texts, spans or token
ids. Queries that train a model hold out one fold of the documents, assigned by the CRC-32 of their
id, and flag it in `held_out`. A document with a null id belongs to no fold: it is excluded from
training and its `held_out` is null. The SQL constants are DuckDB reference queries for the tests.
"""

import os
from datetime import datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.llm import packing, tokens, web_archive
from truetally.llm.columns import in_fold
from truetally.llm.decontamination import find_contamination
from truetally.llm.embedding_dedup import cluster_embeddings
from truetally.llm.language_id import identify_languages, train_language_model
from truetally.llm.line_dedup import dedup_lines
from truetally.llm.lm_scoring import score_texts, train_corpus_model
from truetally.llm.near_dedup import cluster_near_duplicates
from truetally.llm.quality import QualityModel, score_quality, train_quality_model
from truetally.llm.secret_scan import BASE_RULES, find_secrets
from truetally.llm.tasks import SMALL_BATCHES
from truetally.session import default_settings
from truetally.sources.filesystem import Folder
from truetally.sources.scratch import new_scratch_path

# (number of folds, held-out fold) for each model.
LANGUAGE_FOLD = 4, 2
QUALITY_FOLD = 5, 0
CORPUS_MODEL_FOLD = 7, 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CAPTURED_AT = datetime(2025, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its spans as `lang:start:end`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_FOLD)
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    spans = _format_spans(F.col("spans"), "lang").alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", spans
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with base-rule counts and a digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(_format_spans(filter_spans(*base_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to archive packages, read them back and return each record's metadata.

    If `output_dir` is omitted, the packages are temporary and last until the application exits.
    """
    if output_dir is None:
        output_dir = new_scratch_path(spark, "archives")
        Folder(spark, output_dir).create_temporary()
    pages = read_table(spark, data_dir, "pages")
    packages = web_archive.write_packages(pages, output_dir, CAPTURED_AT)
    records = web_archive.read_records(web_archive.read_index(packages))
    return web_archive.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the byte model and the unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(*CORPUS_MODEL_FOLD)
    scored = score_texts(documents, train_corpus_model(documents.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of 4,096 tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each chunk's token ids with a checksum.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with default_settings(documents.sparkSession, SMALL_BATCHES):
        chunks = packing.split_into_chunks(tokens.tokenize(documents, path, END_ID))
        with_checksums = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop(
            "token_ids"
        )
        return packing.pack_chunks(with_checksums)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines, and report the number removed per document."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "text", F.size("removed").cast("long").alias("n_removed")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of five-word shingles, with a threshold of 0.75."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(parts, ",")


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

MINHASH_DEDUP_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 4, 1) + 1)) AS i FROM words WHERE len(w) > 0)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DECONTAMINATION_SQL = f"""
WITH
words AS (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, array_to_string(w[i:i + n - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM items WHERE n > 0)
),
runs AS (
    SELECT doc_id, i, n, array_to_string(w[i:i + n - 1], ' ') AS run
    FROM (
        SELECT *, unnest(range(1, len(w) - n + 2)) AS i FROM words, (SELECT DISTINCT n FROM windows)
    )
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS item_ids
    FROM (SELECT *, unnest(range(i, i + n)) AS word FROM runs JOIN windows USING (n, run))
    GROUP BY 1
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id)
"""
