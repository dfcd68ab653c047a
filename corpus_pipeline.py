"""Convert raw documents to training token IDs using the ``reeltally.llm`` operators.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory containing ``documents``, ``labels`` and ``benchmark``. Each stage reads
the full output of the previous one and is checkpointed as Parquet, so losing an executor never
requires recomputing more than one stage.
"""

from __future__ import annotations

import argparse
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reeltally.llm import bpe
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.line_dedup import drop_duplicate_lines
from reeltally.llm.quality import drop_low_quality, fit_quality_model
from reeltally.llm.queries import BYTE_PAIR_DIGESTS, BYTE_RANKS_FILE
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.tokenizer_files import tokenizer_path
from reeltally.reporting import log
from reeltally.session import create_session
from reeltally.sources import folders
from reeltally.sources.scratch import scratch_path
from reeltally.sources.tables import read_table_as_stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier fitted on ``labels``; keep all rows if there are no labels."""
    labels = read_table_as_stored(spark, sf_dir, "labels")
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document and recompute ``n_chars``.

    Documents emptied by deduplication are dropped. Those already null or empty are kept.
    """
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group; null and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item; null and empty texts never match."""
    return drop_contaminated(docs, read_table_as_stored(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE into little-endian 32-bit ``packed_ids``.

    Null text yields no tokens. Digests of the IDs and the decoded bytes let consumers verify both.
    """
    ranks = bpe.read_ranks(spark, tokenizer_path(BYTE_RANKS_FILE))
    return bpe.round_trip(docs, ranks).selectExpr(
        "doc_id", *BYTE_PAIR_DIGESTS, "packed_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_copied_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe_encoding", encode_documents),
]


def resolve_stage_path(spark: SparkSession, output: str, name: str) -> tuple[str, bool]:
    """Return a stage's output path and whether it already holds a completed write.

    Partial output from an interrupted run is left untouched; the retry uses a sibling directory.
    """
    for attempt in itertools.count(1):
        stage_path = folders.join(
            output, name if attempt == 1 else f"{name}-attempt-{attempt}"
        )
        file_names = folders.list_names(spark, stage_path)
        if not file_names or "_SUCCESS" in file_names:
            return stage_path, bool(file_names)


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage writes plain Parquet under ``output``, which defaults to a scratch directory.
    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or scratch_path(spark, "corpus")
    docs = read_table_as_stored(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path, is_complete = resolve_stage_path(spark, output, name)
        if not is_complete:
            # A failed write can leave an empty directory, which the default save mode rejects.
            stage(spark, docs, sf_dir).write.parquet(stage_path, mode="append")
            log.info("Stored %s", stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder below which every stage's result is stored"
    )
    arguments = parser.parse_args()
    with create_session("corpus-pipeline") as session:
        print(
            f"{run(session, arguments.tables, arguments.output).count()} documents encoded"
        )
