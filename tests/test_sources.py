"""Tests for versioned tables, scratch storage, landing files and IDX files."""

import os
import random
import struct
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reeltally.session import default_settings
from reeltally.sources import archive, folders, idx, scratch, store
from reeltally.sources.listing import SOURCE_FILE, list_files
from reeltally.sources.store import Table, read_stored
from reeltally.sources.tables import SCHEMAS
from tests.odd_tables import generate_idx_pair
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    get_physical_plan,
    stopped_before_commit,
    write_files,
)

REPOSITORY = Path(__file__).parents[1]


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_returns_last_replace_plus_later_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id long")
    assert (table.version(), ids(table.read())) == (-1, [])
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")), version=99)
    table.append(spark.range(1))
    assert (table.version(), ids(table.read()), ids(snapshot_df)) == (
        100,
        [0, 10, 11],
        [0, 1],
    )
    assert ids(spark.read.parquet(*table.superseded())) == [0, 1]
    with pytest.raises(ValueError, match="already at version 100"):
        table.append(spark.range(1), version=100)


def test_replace_since_preserves_earlier_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for version in (0, 99, 100, 250):
        table.append(spark.range(version, version + 1), version)
    assert ids(table.read(table.parts(since=100))) == [100, 250]
    table.replace(spark.range(7, 8), version=300, since=100)
    assert ids(table.read()) == [0, 7, 99]
    assert ids(table.read(table.superseded())) == [100, 250]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with stopped_before_commit():
        table.replace(spark.range(5))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(spark.range(1))) == ids(table.read()) == [0]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    table_dir = write_files(tmp_path, {"notes.txt": "keep me"})
    for num_rows in (1, 2):
        Table(spark, table_dir).replace(spark.range(num_rows))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert ids(read_stored(spark, table_dir)) == [0, 1]


def test_plain_parquet_reader_cannot_mix_versions(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for num_rows in (1, 2):
        table.replace(spark.range(num_rows))
    with pytest.raises(Exception, match="SEVERAL-VERSIONS"):
        pq.read_table(tmp_path)
    assert pq.read_table(table.parts()[0]).num_rows == 2


def test_reclaim_deletes_only_superseded_versions_from_current_run(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    previous_run_parts = table.parts()
    monkeypatch.setattr(store, "_written", set())
    table.replace(spark.range(2))
    replaced_parts = table.parts()
    table.replace(spark.range(3))
    assert table.reclaim() == replaced_parts and not os.path.exists(replaced_parts[0])
    assert table.superseded() == previous_run_parts and ids(table.read()) == [0, 1, 2]


def test_checkpoints_and_scratch_tables_are_deleted_on_exit(tmp_path):
    script = f"""if True:
        from pyspark.sql import SparkSession
        from reeltally.sources import scratch
        settings = {{"spark.checkpoint.dir": {str(tmp_path)!r}, "spark.ui.enabled": "false"}}
        spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
        rows = scratch.checkpoint(scratch.materialise(spark.range(3), "numbers"))
        print(rows.count())"""
    # The JVM inherits stdout, so this call also waits for the JVM to exit.
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=REPOSITORY, timeout=600
    )
    assert stdout.split() == [b"3"]
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_read_stored_supports_plain_parquet(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "plain"))
    assert ids(read_stored(spark, str(tmp_path / "plain"))) == [0, 1]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path, set_conf):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    scratch_df = scratch.materialise(spark.range(3), "numbers")
    assert all(str(tmp_path) in path for path in scratch_df.inputFiles())


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_default_settings_are_temporary_and_do_not_override_session(spark, set_conf):
    set_conf("reeltally.own", "mine")
    with default_settings(
        spark, {"reeltally.own": "default", "reeltally.other": "default"}
    ):
        assert spark.conf.get("reeltally.own") == "mine"
        assert spark.conf.get("reeltally.other") == "default"
    assert spark.conf.get("reeltally.own") == "mine"
    assert spark.conf.get("reeltally.other", None) is None


def test_default_setting_persists_until_last_context_exits(spark):
    first, second = (
        default_settings(spark, {"reeltally.shared": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("reeltally.shared") == "on"
    assert spark.conf.get("reeltally.shared", None) is None


def test_landing_files_preserve_content_and_file_id(spark, tmp_path):
    files = [(-7, "a\r\nb"), (0, ""), (2**62, "\ufeffé\n")]
    archive.write_landing_files(
        spark.createDataFrame(files, "file_id long, content string"), str(tmp_path)
    )
    landing_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    actual = landing_df.select(
        archive.file_id("path"), col("content").cast("string")
    ).collect()
    assert_same_rows(actual, [(file_id, content + "\n") for file_id, content in files])


def test_file_id_is_parsed_from_path(spark):
    paths = [
        "s3a://b/2025/export-17.csv",
        "/x/9/4.csv.gz",
        "/x/file_id=3/part-0.txt",
        "/x/9/a.csv",
    ]
    assert evaluate_expression(spark, archive.file_id, paths) == [17, 4, 3, None]
    paths = [
        "/x/2025-03-01.csv",
        "/x/part-00003-9f2c-c000.csv",
        "/x/my%20export%205.csv",
    ]
    assert evaluate_expression(spark, archive.file_id, paths) == [None, None, 5]


def test_listed_files_with_special_characters_are_readable(spark, tmp_path):
    names = ["a b.csv", "100%20.csv", "[1].csv", "1.csv", "{x,y}*?.csv", "é+.csv"]
    input_dir = write_files(tmp_path, {name: name for name in names})
    paths = [
        folders.uri_to_literal_path(row[SOURCE_FILE])
        for row in list_files(spark, input_dir).collect()
    ]
    assert sorted(line for (line,) in spark.read.text(paths).collect()) == sorted(names)


def parse_idx_images(file_id, split, image_bytes, label_bytes):
    (count,) = struct.unpack(">i", label_bytes[4:8])
    return [
        (
            file_id,
            i,
            split,
            label if label < 10 else None,
            list(image_bytes[16 + 784 * i :][:784]),
        )
        for i, label in zip(range(count), label_bytes[8:])
    ]


@pytest.mark.parametrize("piece_images", [None, 4])
def test_decodes_idx_pairs_with_and_without_chunking(spark, piece_images):
    rng = random.Random(0)
    pairs = [
        (i, "train", *generate_idx_pair(rng, count))
        for i, count in enumerate([0, 1, 4, 5, 19])
    ]
    decoded_df = idx.decode(
        spark.createDataFrame(pairs, SCHEMAS["digit_files"]), piece_images
    )
    assert_same_rows(
        decoded_df.collect(),
        [image for pair in pairs for image in parse_idx_images(*pair)],
    )


def test_idx_files_are_paired_by_name(spark, tmp_path):
    for name in ("train", "t10k", "lonely"):
        image_bytes, label_bytes = generate_idx_pair(random.Random(name), 2)
        (tmp_path / f"{name}-images-idx3-ubyte").write_bytes(image_bytes)
        if name != "lonely":
            (tmp_path / f"{name}-labels-idx1-ubyte").write_bytes(label_bytes)
    pairs_df = idx.read_idx_pairs(spark, os.fspath(tmp_path)).select(
        "split_name", idx.validation_error()
    )
    assert_same_rows(
        pairs_df.collect(), [("train", None), ("test", None), ("test", "missing_file")]
    )


def test_image_files_join_small_label_files_without_shuffle(spark, tmp_path, set_conf):
    # Both files contain placeholder bytes rather than valid IDX data.
    (tmp_path / "a-images-idx3-ubyte").write_bytes(b"images")
    (tmp_path / "b-labels-idx1-ubyte").write_bytes(b"labels")
    for threshold, expect_shuffle in (("1m", False), ("-1", True)):
        set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
        pairs_df = idx.read_idx_pairs(spark, os.fspath(tmp_path)).select(
            "image_bytes", "label_bytes"
        )
        assert ("hashpartitioning" in get_physical_plan(pairs_df)) == expect_shuffle
        assert_same_rows(pairs_df.collect(), [(b"images", None), (None, b"labels")])
