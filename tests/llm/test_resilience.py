"""Tests for the corpus operators with skewed duplicate groups and custom column names."""

import pytest

from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.line_dedup import drop_duplicate_lines
from reeltally.llm.simhash import drop_near_duplicates, find_near_duplicates
from reeltally.operators.skew import HOT_KEY_ROWS
from tests.llm.corpora import make_sentence
from tests.support import get_max_partition_fraction


def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, set_conf, uncoalesced
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    # A hot key gets one salt per input partition; 8 salts rarely collide in 31 shuffle partitions.
    set_conf("spark.sql.files.minPartitionNum", "16")
    set_conf("spark.sql.shuffle.partitions", "31")
    num_rows = 3 * HOT_KEY_ROWS
    docs = spark.range(0, num_rows, 1, 8).selectExpr(
        "id AS doc_id", "string(id % 2 * id) AS text"
    )
    components = find_near_duplicates(docs)
    assert components.filter("component_id = 0").count() == num_rows // 2
    assert get_max_partition_fraction(components.filter("component_id >= 0")) < 0.35


def test_supports_custom_id_and_text_columns(spark):
    original = make_sentence(60, 1)
    leak = make_sentence(60, 2)
    extra = make_sentence(60, 3)
    rows = [
        (1, original),
        (2, original.upper()),
        (3, leak),
        (4, f"{original}\n{extra}"),
    ]
    docs = spark.createDataFrame(
        [(*row, 0, 1) for row in rows], "the.id doc doc_id text".split()
    )
    column_args = {"id_col": "the.id", "text_col": "doc"}
    benchmark = spark.createDataFrame([(0, leak)], ["item_id", "text"])
    clean_docs = drop_near_duplicates(
        drop_duplicate_lines(docs, **column_args), **column_args
    )
    clean_docs = drop_contaminated(clean_docs, benchmark, **column_args)
    assert sorted(clean_docs.collect()) == [(1, original, 0, 1), (4, extra, 0, 1)]
