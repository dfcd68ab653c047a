"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Each classifier excludes one fold of ids from
training and flags those rows as ``held_out``, so accuracy can be evaluated from the output.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, crc32, expr, lit, lower, lpad

from reeltally.llm import bpe, quality, rules, token_store
from reeltally.llm.decontamination import flag_contaminated
from reeltally.llm.language import fit_language_model, identify_languages
from reeltally.llm.line_dedup import deduplicate_lines
from reeltally.llm.sharding import shard_documents
from reeltally.llm.simhash import find_near_duplicates
from reeltally.llm.tokenizer_files import tokenizer_path
from reeltally.llm.toxicity import fit_toxicity_model, score_toxicity
from reeltally.sources.scratch import scratch_path
from reeltally.sources.tables import read_table_as_stored

NUM_SHARDS = 40
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3
BYTE_PAIR_DIGESTS = (
    "length(packed_ids) div 4 AS n_tokens",
    "sha2(packed_ids, 256) AS ids_sha256",
    "sha2(decoded, 256) AS decoded_sha256",
)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    manifest = shard_documents(_read_documents(spark, data_dir), NUM_SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate component."""
    components = find_near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, with flags for failing a base rule and passing all rules."""
    base_failed = expr(" OR ".join(rules.BASE_RULES.values())).alias("base_failed")
    evaluated = rules.apply_rules(_read_documents(spark, data_dir))
    return evaluated.select("doc_id", *rules.COUNT_COLUMNS, base_failed, "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(2, of=4)
    predicted = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(spark, tokenizer_path(BYTE_RANKS_FILE))
    round_tripped = bpe.round_trip(_read_documents(spark, data_dir), ranks)
    return round_tripped.selectExpr("doc_id", *BYTE_PAIR_DIGESTS)


def documents_without_copied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""

    @arrow_udf("bigint")
    def checksum(rows: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.values.to_numpy().astype("<u4")) for row in rows], "int64"
        )

    path = scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(WORD_TOKENIZER_FILE)
    docs = _read_documents(spark, data_dir)
    token_store.write_tokens(docs, path, tokenizer, EOS_TOKEN_ID, by_words=True)
    return (
        token_store.read_tokens(spark, path)
        .withColumn("ids_crc32", checksum("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on three quarters of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(2, of=4)
    labels = read_table_as_stored(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return _with_predictions(scored, held_out, TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark item, and the item of which it holds most."""
    benchmark = read_table_as_stored(spark, data_dir, "benchmark")
    return flag_contaminated(_read_documents(spark, data_dir), benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(1, of=3)
    labels = read_table_as_stored(spark, data_dir, "labels").filter(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return _with_predictions(scored, held_out, quality.THRESHOLD)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_as_stored(spark, data_dir, "documents")


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _with_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
