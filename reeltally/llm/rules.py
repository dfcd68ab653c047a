"""Quality filters evaluated as a short-circuit cascade, using only built-in Spark functions.

A rule is a SQL predicate that rejects a document when true. It may reference ``text``, ``words``
and the metrics from ``compute_text_metrics``. The cascade is a single CASE expression, so
evaluation stops at the first rule that rejects. Rule order affects cost, not which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltally.functions.columns import evaluate_once
from reeltally.llm.documents import select_id_and_text, let
from reeltally.reporting import log
from reeltally.session import get_parallelism
from reeltally.sources.scratch import cached

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": r"n_dup_lines > 0 AND 2 * n_dup_lines > regexp_count(text, r'\S[^\n]*')",
    "mostly_capitals": r"2 * regexp_count(text, r'\p{Lu}') > word_chars",
    "few_real_words": r"10 * regexp_count(text, r'\p{L}\S*') < 7 * n_words",
    "mostly_bullets": (
        r"10 * regexp_count(text, r'\n[ \t]*[-*•‣◦] ') > 9 * (1 + regexp_count(text, r'\n'))"
    ),
    "trailing_ellipses": (
        "(contains(text, '...') OR contains(text, '…')) AND "
        r"10 * regexp_count(text, r'(?dm)(?:[.]{3}|…)\r?$') > 3 * (3 + regexp_count(text, r'\n'))"
    ),
    "placeholder_text": "contains(text, 'orem ipsum') OR contains(text, 'orem Ipsum')",
}

SAMPLE_ROWS = 2000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_POSITION_BITS = 32
# Lower bound on a rule's estimated cost, so timing noise cannot make a rule appear free.
_MIN_SECONDS_PER_ROW = 1e-6


@dataclass(frozen=True)
class CascadeStep:
    """A rule in a cascade, with its per-row cost and its rejection rate on rows that reach it."""

    name: str
    condition: str
    seconds: float = 0.0
    rejects: float = 0.0


def compute_text_metrics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``words`` (split on ASCII whitespace) and ``COUNT_COLUMNS``.

    ``word_chars`` counts code points in words and ``n_symbols`` counts characters in ``#*$%&|<>``.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated word trigram. All metrics are zero for null text.
    """
    return _with_text_metrics(select_id_and_text(docs, id_col, text_col))


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, str] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[CascadeStep]:
    """Profile the rules on about ``sample_rows`` rows and order them by rejections per unit cost."""
    row_count = docs.count()
    conditions = list(rules.values())
    if not row_count or not rules:
        return [CascadeStep(name, condition) for name, condition in rules.items()]
    sampled_docs = select_id_and_text(docs, id_col, text_col).sample(
        min(1.0, sample_rows / row_count), seed=0
    )
    with cached(
        _with_text_metrics(sampled_docs.repartition(get_parallelism(docs.sparkSession)))
    ) as sample:
        outcome_counts = (
            sample.groupBy(array(*map(_is_rejected, conditions))).count().collect()
        )
        sample_size = max(sum(count for _, count in outcome_counts), 1)
        overhead = min(_time_rule(sample, "n_words < 0") for _ in range(2))
        seconds_per_row = [
            (_time_rule(sample, condition) - overhead) / sample_size
            for condition in conditions
        ]
    return order_rules(rules, seconds_per_row, outcome_counts)


def order_rules(
    rules: Mapping[str, str],
    seconds_per_row: Sequence[float],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order rules greedily by how many of the remaining rows they reject per second.

    ``outcome_counts`` holds the sampled row count for each combination of rejection flags, so a
    rule gets no credit for rows that an earlier rule rejected. Ties are broken by lower cost, then
    by input order.
    """
    rule_items, steps = list(rules.items()), []
    costs = {
        rule: max(cost, _MIN_SECONDS_PER_ROW)
        for rule, cost in enumerate(seconds_per_row)
    }
    while costs:
        remaining = sum(count for _, count in outcome_counts) or 1
        rejection_rates = {
            rule: sum(n for flags, n in outcome_counts if flags[rule]) / remaining
            for rule in costs
        }
        best = max(
            costs, key=lambda rule: (rejection_rates[rule] / costs[rule], -costs[rule])
        )
        steps.append(
            CascadeStep(*rule_items[best], costs.pop(best), rejection_rates[best])
        )
        outcome_counts = [
            (flags, count) for flags, count in outcome_counts if not flags[best]
        ]
    return steps


def apply_rules(
    docs: DataFrame,
    cascade: Sequence[CascadeStep] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Evaluate the rules and return ``doc_id``, ``COUNT_COLUMNS``, ``rejected_by`` and ``kept``.

    If ``cascade`` is omitted, one is planned from ``RULES`` on the input. Rule order can change
    which failing rule ``rejected_by`` reports, but never which rows are kept. A predicate that
    evaluates to null does not reject. Null and empty texts fail as too short, duplicate rows get
    the same result, and empty input yields empty output. Only the sample is shuffled.
    """
    if cascade is None:
        cascade = plan_cascade(docs, id_col=id_col, text_col=text_col)
        log.info(
            "Order of the quality rules: %s", ", ".join(step.name for step in cascade)
        )
    rejected_by = when(lit(False), lit(None).cast("string"))
    for step in cascade:
        rejected_by = rejected_by.when(expr(step.condition), step.name)
    evaluated = compute_text_metrics(docs, id_col, text_col).select(
        "doc_id", *COUNT_COLUMNS, evaluate_once(rejected_by).alias("rejected_by")
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def _is_rejected(condition: str) -> Column:
    return coalesce(expr(condition), lit(False))


def _time_rule(sample: DataFrame, condition: str) -> float:
    start_time = time.perf_counter()
    sample.select(expr(condition)).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time


def _with_text_metrics(docs: DataFrame) -> DataFrame:
    text, words = col("text"), col("words")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = (
        size(words),
        length(concat_ws("", words)),
        regexp_count(text, lit("[#*$%&|<>]")),
        let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        _count_repeated_ngram_words(words),
    )
    metric_cols = (
        count.cast("bigint").alias(name) for name, count in zip(COUNT_COLUMNS, counts)
    )
    tokenized = docs.withColumn(
        "words", evaluate_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
    )
    return tokenized.select("*", inline(array(struct(*metric_cols))))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated trigrams, finding candidates by short hash and verifying by text."""

    def pack_hash_and_start(third_word: Column, start: Column) -> Column:
        trigram_hash = xxhash64(words[start], words[start + 1], third_word)
        return shiftleft(trigram_hash, _POSITION_BITS) + start

    def resolve_trigram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("text"), start.alias("start"))

    packed_keys = transform(F.slice(words, 3, size(words)), pack_hash_and_start)
    candidates = _find_duplicates_by_key(
        packed_keys, lambda packed_key: shiftright(packed_key, _POSITION_BITS)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, resolve_trigram), lambda trigram: trigram["text"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array elements whose key occurs more than once."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)
