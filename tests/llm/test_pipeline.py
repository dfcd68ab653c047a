"""End-to-end tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import hashlib
from unittest import mock

import numpy as np
import pytest

import corpus_pipeline
from reeltally.llm import bpe
from reeltally.llm.byte_pairs import Vocabulary
from reeltally.llm.queries import BYTE_RANKS_FILE
from reeltally.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_paragraphs,
    make_sentence,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = make_sentence(30, "benchmark item")


def write_tables(spark, data_dir, rows, labels=()):
    extra_cols = (
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    tables = {
        "documents": make_documents_df(spark, rows).selectExpr("*", *extra_cols),
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), tables["documents"].columns


def decoded(spark, encoded):
    vocabulary = Vocabulary(bpe.read_ranks(spark, tokenizer_path(BYTE_RANKS_FILE)))
    texts = []
    for row in encoded.collect():
        raw = vocabulary.decode(np.frombuffer(row.packed_ids, "<u4", row.n_tokens))
        assert hashlib.sha256(raw).hexdigest() == row.decoded_sha256
        texts.append((row.doc_id, raw.decode()))
    return texts


def stop_while_writing(spark, docs, sf_dir):
    return docs.filter("assert_true(doc_id < 40, 'stopped on purpose') IS NULL")


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path):
    good = {n: "\n".join(make_paragraphs(3 + n % 4, n)) for n in range(40)}
    good[40], good[41] = make_sentence(3000, "one line"), make_sentence(
        3000, "another line"
    )
    low_quality = {
        n: "$$$ ".join("\n".join(make_paragraphs(3 + n % 4, n)).split(" "))
        for n in range(50, 70)
    }
    unique_text = "\n".join(make_paragraphs(3, "own"))
    injected = {
        80: f"{unique_text}\n{good[3]}",
        81: good[5],
        82: f"{good[40]} Extra.",
        83: f"{make_sentence(40, 'before')} {BENCHMARK_ITEM} {make_sentence(40, 'after')}",
    }
    labels = [(n, int(n in good)) for n in [*good, *low_quality] if n % 5]
    data_dir, columns = write_tables(
        spark, tmp_path, (good | low_quality | injected).items(), labels
    )
    output = str(tmp_path / "output")
    failing_stages = [
        *corpus_pipeline.STAGES[:2],
        (corpus_pipeline.STAGES[2][0], stop_while_writing),
    ]
    with mock.patch.object(corpus_pipeline, "STAGES", failing_stages):
        with pytest.raises(Exception, match="stopped on purpose"):
            corpus_pipeline.run(spark, data_dir, output)
    encoded = corpus_pipeline.run(spark, data_dir, output)

    assert_same_rows(decoded(spark, encoded), (good | {80: unique_text}).items())
    remaining_ids = {*good, *low_quality, *injected}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(low_quality), {81}, {82}, {83}]
    ):
        df, remaining_ids = (
            spark.read.parquet(f"{output}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert (
            df.columns == columns
            and {row.doc_id for row in df.collect()} == remaining_ids
        )
        assert df.filter("n_chars != length(text)").isEmpty()


def test_reuses_completed_stage_and_preserves_incomplete_output(spark, tmp_path):
    data_dir, _ = write_tables(spark, tmp_path, [(1, "one"), (2, "two")])
    output = tmp_path / "output"
    stage = mock.Mock(return_value=spark.range(2))
    spark.range(7, 9).write.parquet(str(output / "ids"))
    (output / "ids" / "_SUCCESS").unlink()
    stale_files = set((output / "ids").iterdir())
    with mock.patch.object(corpus_pipeline, "STAGES", [("ids", stage)]):
        results = [corpus_pipeline.run(spark, data_dir, str(output)) for _ in range(2)]

    for result in [*results, spark.read.parquet(str(output / "ids-attempt-2"))]:
        assert_same_rows(result.collect(), [(0,), (1,)])
    assert stage.call_count == 1 and set((output / "ids").iterdir()) == stale_files


def test_handles_edge_case_rows(spark, tmp_path):
    data_dir, _ = write_tables(spark, tmp_path, EDGE_CASE_ROWS)
    expected = {
        (doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text and text.strip()
    } | {(0, "")}
    assert_same_rows(decoded(spark, corpus_pipeline.run(spark, data_dir)), expected)


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])[0]).collect() == []
    )
