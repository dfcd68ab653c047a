"""Tests for whole-file and split CSV reads. The malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest

from reeltally.sources.csv import Layout, is_malformed, read_csv
from tests.odd_tables import format_csv_record
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
    write_files,
)

LAYOUT = Layout(("a", "b", "c"))
CSV_FRAGMENTS = [
    "x",
    "yy",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    '",',
    ',"',
    "\\",
    "#",
    "'",
    "é",
    "\U0001f3ac",
]
CSV_FRAGMENTS += ["\0", "\t", "\x85", "\u2028", "\ufeff", "\uffff"]


def generate_random_csv(seed, num_records=150):
    rng = random.Random(seed)

    def generate_field():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 2, 4, 4, 150])))

    field_counts = rng.choices([3] * 8 + [1, 2, 5], k=num_records)
    lines = [
        format_csv_record(rng, [generate_field() for _ in range(n)])
        for n in field_counts
    ]
    endings = ["\n", "\r\n", "\n\n", "\r\n\r\n"]
    return (
        "a,b,c"
        + "".join(rng.choice(endings) + line for line in lines)
        + rng.choice(["", "\n"])
    )


def parsed_by_python(content):
    records = list(filter(None, csv.reader(io.StringIO(content, newline=""))))[1:]
    return [
        (*[field or None for field in (row + ["", ""])[:3]], len(row) != 3)
        for row in records
    ]


def collect_fields(df):
    return df.select(*LAYOUT.columns, is_malformed()).collect()


@pytest.fixture
def tiny_splits(set_conf):
    """Configure input splits smaller than many records, several per task, and tiny Arrow batches."""
    set_conf("spark.sql.files.maxPartitionBytes", "150")
    set_conf("spark.sql.files.maxPartitionNum", "8")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


def test_whole_file_read_matches_python_csv(spark, tmp_path):
    files = {
        f"day={seed % 2}/{seed}.csv": generate_random_csv(seed) for seed in range(8)
    }
    df = read_csv(spark, write_files(tmp_path, files), LAYOUT)
    assert "MapInArrow" not in get_physical_plan(df)
    assert_same_rows(collect_fields(df), sum(map(parsed_by_python, files.values()), []))


def test_split_read_matches_python_csv(spark, tmp_path, tiny_splits):
    files = {
        "1.csv": generate_random_csv(1),
        "2.csv": generate_random_csv(2),
        "small.csv": generate_random_csv(3, 2),
    }
    df = read_csv(spark, write_files(tmp_path, files), LAYOUT, whole_file_bytes=0)
    assert_same_rows(collect_fields(df), sum(map(parsed_by_python, files.values()), []))


def test_split_read_matches_whole_file_read_on_all_columns(
    spark, tmp_path, tiny_splits
):
    files = {
        "a mark.csv": "\ufeff\r\n\n" + generate_random_csv(4) + "\n",
        "b.csv": generate_random_csv(5) + "\n",
    }
    folder = write_files(tmp_path, files)
    split_df = read_csv(spark, folder, LAYOUT, whole_file_bytes=0)
    assert_same_rows(split_df.collect(), read_csv(spark, folder, LAYOUT).collect())


def test_quote_in_unquoted_field_does_not_affect_later_records(
    spark, tmp_path, tiny_splits
):
    content = 'a,b,c\n1,12" single,x\n' + '2,"two\nlines",y\n' * 200 + '3,7" single,z\n'
    folder = write_files(tmp_path, {"1.csv": content})
    df = read_csv(spark, folder, LAYOUT, whole_file_bytes=0)
    assert_same_rows(collect_fields(df), parsed_by_python(content))


def test_large_file_is_split_across_partitions(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    folder = write_files(tmp_path, {"1.csv": generate_random_csv(6, 1500)})
    assert get_max_partition_fraction(read_csv(spark, folder, LAYOUT)) == 1
    assert (
        get_max_partition_fraction(
            read_csv(spark, folder, LAYOUT, whole_file_bytes=1000)
        )
        < 0.2
    )


def test_malformed_records_are_detected_despite_column_pruning(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": "a,b,c\n1,2,3\n4,5\n6,7,8,9\n"})
    for limit in (0, 2**20):
        df = read_csv(spark, folder, LAYOUT, whole_file_bytes=limit)
        malformed_flags = dict(df.select("a", is_malformed()).collect())
        assert malformed_flags == {"1": False, "4": True, "6": True}


def test_reads_gzip_files(spark, tmp_path):
    content = generate_random_csv(7, 30)
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(content.encode()))
    for limit in (0, 2**20):
        df = read_csv(spark, str(tmp_path), LAYOUT, whole_file_bytes=limit)
        assert_same_rows(collect_fields(df), parsed_by_python(content))


def test_reads_backslash_escaped_quotes(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": 'a,b,c\n1,"say \\"hi\\", ok",3\n'})
    df = read_csv(spark, folder, Layout(LAYOUT.columns, "\\"), whole_file_bytes=0)
    assert collect_fields(df) == [("1", 'say "hi", ok', "3", False)]


def test_infers_column_names_from_header(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": '\ufeffid,"a.b, c",last\r\n1,2,3\r\n'})
    layout = Layout.from_header(spark, folder)
    assert layout.columns == ("id", "a.b, c", "last")
    assert read_csv(spark, folder, layout).first()[1:4] == ("1", "2", "3")


@pytest.mark.parametrize("limit", [0, 2**25], ids=["split", "whole"])
def test_carriage_returns_wide_records_and_unclosed_quotes(
    spark, tmp_path, tiny_splits, limit
):
    files = {
        "leading.csv": "a,b,c\n\r1,2,3\n4,5,6\n",
        "bare.csv": 'a,b,c\r7,"x\ry",8\r"two\nlines",9,"z\r"\r',
        "wide.csv": "a,b,c\nwide" + ",x" * 25_000 + "\nafter,wide,one\n",
        "late.csv": "\r\n" * 200 + '"a\n' + "a" * 400 + '",b,c\nlate,header,file',
        "empty.csv": "",
    }
    unclosed = {"unclosed.csv": 'a,b,c\nopen,"never\n' + "closed\n" * 50}
    df = read_csv(spark, write_files(tmp_path, files | unclosed), LAYOUT, limit)
    expected = [("open", "never" + "\nclosed" * 50, None, True)]
    assert_same_rows(
        collect_fields(df), sum(map(parsed_by_python, files.values()), expected)
    )
    assert len(df.filter("a = 'wide'").first().malformed_text) == 50_004


@pytest.mark.parametrize("limit", [0, 2**25], ids=["split", "whole"])
def test_backslash_escaped_files_use_per_file_headers(
    spark, tmp_path, tiny_splits, limit
):
    rng, files, expected = random.Random(0), {}, []
    for file_index, header in enumerate(["a,b,c", "c,B,a", "d,a", "a,b,c"]):
        names, lines = header.lower().split(","), [header]
        for _ in range(40):
            row = {
                name: "".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 3, 90])))
                for name in names
            }
            escaped = (
                text.replace("\\", "\\\\").replace('"', '\\"') for text in row.values()
            )
            lines.append(",".join(f'"{text}"' for text in escaped))
            expected.append((*(row.get(name) or None for name in "abcd"), False))
        files[f"{file_index}.csv"] = "\n".join(lines)
    layout = Layout.from_header(spark, write_files(tmp_path, files), "\\")
    assert layout.columns == ("a", "b", "c", "d")
    df = read_csv(spark, str(tmp_path), layout, limit)
    assert_same_rows(df.select(*"abcd", is_malformed()).collect(), expected)


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_split_read_matches_whole_file_read_on_fuzzed_input(
    spark, tmp_path, tiny_splits, escape
):
    rng = random.Random(1)
    files = {
        f"{n}.csv": "".join(rng.choices('xx,,""\\\n\n\r', k=1500)) for n in range(4)
    }
    folder = write_files(tmp_path, files)
    layout = Layout(LAYOUT.columns, escape)
    whole, split = (
        read_csv(spark, folder, layout, limit).collect() for limit in (2**25, 0)
    )
    assert len(whole) > 400
    assert_same_rows(split, whole)
