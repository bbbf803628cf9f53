"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). When an operator
returns text or tokens, its query reports their digests, which are enough to compare two runs.

Each ``_SQL`` constant is the DuckDB equivalent of the query above it.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.llm import corpus, spans
from callyield.llm.embedding_dedup import embedding_groups
from callyield.llm.exact_dedup import exact_groups
from callyield.llm.line_dedup import drop_shared_lines
from callyield.llm.main_text import extract_main_text
from callyield.llm.mixing import Recipe, plan_mix, cyclic_weights
from callyield.llm.packing import pack_pieces
from callyield.llm.pii import find_pii, fit_synthetic_model
from callyield.llm.pii_candidates import BASE_KINDS
from callyield.llm.secret_scan import BASE_RULES, BlobLedger
from callyield.llm.simhash import simhash_groups
from callyield.llm.tokens import token_pieces
from callyield.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from callyield.sources.tables import table_path
from callyield.storage.scratch import scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.98
MIN_LINE_LENGTH = 10
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
RECIPE = Recipe(cyclic_weights((5, 2, 1)), volume=1.5, max_repeats=2)

_A_TO_Z = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = simhash_groups(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, starting from an empty ledger."""
    ledger = BlobLedger(spark, scratch_path(spark, "ledger"))
    findings_df = ledger.scan(table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["rank"] < len(BASE_RULES))
    return _span_report(
        findings_df.withColumn("base_spans", base_spans),
        [rule.kind for rule in BASE_RULES],
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id retained from that group."""
    groups_df = exact_groups(table(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), {_A_TO_Z}) AS lowered FROM documents)
    WINDOW equal AS (PARTITION BY lowered)"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near neighbours with the same label, and their near-duplicate group."""
    return embedding_groups(table(spark, data_dir, "embeddings"), MIN_COSINE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs_df = table(spark, data_dir, "documents")
    pieces_df = token_pieces(docs_df, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, SEQUENCE_LENGTH, docs_df.count())


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and report line counts and the remaining text's hash."""
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = drop_shared_lines(docs_df, MIN_LINE_LENGTH)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


SHARED_LINES_SQL = f"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
    judged AS (
        SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
        FROM (SELECT *, translate(trim(line, '{string.whitespace}'), {_A_TO_Z}) AS key FROM lines))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id"""


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles_df = extract_main_text(
        corpus.ensure_min_partitions(table(spark, data_dir, "pages"))
    )
    return articles_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix, with its source's target."""
    plan_df = plan_mix(table(spark, data_dir, "documents"), RECIPE)
    taken_expr = "size * copies AS taken"
    return plan_df.selectExpr(
        "doc_id", "size", "source_size", "target", taken_expr, "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    findings_df = find_pii(
        table(spark, data_dir, "documents"), fit_synthetic_model(spark)
    )
    return _span_report(findings_df, BASE_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = corpus.ensure_min_partitions(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs_df, toxicity_model(spark, data_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the evaluation holdout."""
    train_labels_df = table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(table(spark, data_dir, "documents"), train_labels_df)


def is_held_out() -> Column:
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3, F.lit(1)
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _span_report(findings_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return findings_df.select(
        "doc_id",
        *(
            spans.count_by_kind(F.col("base_spans"), kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.as_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
    )
