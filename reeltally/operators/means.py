"""Exact decimal means, using a single algorithm for any magnitude and precision.

Floating-point summation is order-dependent: a mean of 7.125 can round either way, and a 9 added
between 1e17 and -1e17 can be lost. This module treats each double as its printed decimal value,
an integer mantissa times a power of ten. Mantissas are summed exactly per group and exponent.
Each group's few partial sums are then combined by long addition and division on six-digit limbs.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import quoted

# Partial sum columns, after the grouping keys: ``cnt`` values sum to ``total * 10 ** power``.
PARTIAL_SUM_SCHEMA = "power int, cnt bigint, total decimal(38,0)"
# Tie-breaker column: orders means that are equal as doubles by their first 37 digits.
LEADING_DIGITS = "leading_digits"

# Six-digit limbs can be summed over nine trillion rows without overflowing a bigint.
_LIMB_BASE = 10**6
# Extra limbs of quotient precision beyond the last digit of the sum.
_EXTRA_LIMBS = 8


class RoundingMode(Enum):
    """How to round a mean to two decimal places. Values are Spark SQL function names."""

    NONE = None
    HALF_UP = "round"
    HALF_EVEN = "bround"


def exact_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rounding: RoundingMode = RoundingMode.NONE,
) -> DataFrame:
    """Compute ``cnt`` and ``mean`` of finite doubles per group, omitting all-null groups."""
    return means_from_partial_sums(
        partial_sums(df, keys, value_col), keys, rounding
    ).drop(LEADING_DIGITS)


def partial_sums(
    df: DataFrame, keys: Sequence[str], value_col: str, sign: str = "1"
) -> DataFrame:
    """Aggregate a table or stream into one ``PARTIAL_SUM_SCHEMA`` row per group and exponent.

    Rows for which the SQL expression ``sign`` is -1 are treated as retractions.
    """
    x = quoted(value_col)
    # Fast path: most values are multiples of 0.001 and give the same decimal without a string cast.
    is_fixed_point = f"abs({x}) < 1e12 AND rint({x} * 1e3) / 1e3 = {x}"
    mantissa = f"substring_index(string({x}), 'E', 1)"
    exponent = f"int(split_part(string({x}) || 'E0', 'E', 2))"
    scale = f"length(substring_index({mantissa}, '.', -1))"
    decomposed_df = df.selectExpr(
        *map(quoted, keys),
        f"if({is_fixed_point}, -3, {exponent} - {scale}) AS power",
        f"{sign} * if({is_fixed_point}, bigint(rint({x} * 1e3)), bigint(replace({mantissa}, '.'))) AS m",
        f"{sign} AS sign",
    )
    total_sql = " + ".join(
        f"cast(sum(m div {unit} % {_LIMB_BASE}) AS decimal(19, 0)) * {unit}"
        for unit in (1, _LIMB_BASE, _LIMB_BASE**2)
    )
    return decomposed_df.groupBy(*map(quoted, keys), "power").agg(
        F.expr("sum(if(m IS NULL, 0, sign)) AS cnt"),
        F.expr(f"cast({total_sql} AS decimal(38, 0)) AS total"),
    )


def add_up(sums: DataFrame) -> DataFrame:
    """Merge partial sums that match on all other columns, dropping those that net to zero."""
    keys = map(quoted, sums.drop("cnt", "total").columns)
    merged_df = sums.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total")
    )
    return merged_df.filter("cnt IS DISTINCT FROM 0 OR total != 0")


def means_from_partial_sums(
    sums: DataFrame, keys: Sequence[str], rounding: RoundingMode = RoundingMode.NONE
) -> DataFrame:
    """Compute each group's ``cnt``, ``mean`` and ``LEADING_DIGITS`` from its partial sums."""
    term_sql = """struct(
        (power - pmod(power, 6)) div 6 AS limb, int(sign(total)) AS sign,
        lpad(abs(total) || repeat('0', pmod(power, 6)), 42, '0') AS digits)"""
    grouped = sums.filter("cnt > 0").groupBy(*map(quoted, keys))
    grouped = grouped.agg(
        F.expr("sum(cnt) AS cnt"), F.expr(f"collect_list({term_sql}) AS terms")
    )
    return grouped.selectExpr(
        *map(quoted, keys), "cnt", f"inline(array({_build_mean_sql(rounding)}))"
    )


def _build_mean_sql(rounding: RoundingMode) -> str:
    """Build SQL dividing the sum of ``terms`` by ``cnt``. Each step can reference earlier ones."""

    def build_carry_sql(expr: str) -> str:
        return f"floor(({expr}) / {_LIMB_BASE})"

    steps = {
        "lowest": f"least(array_min(terms.limb), 0) - {_EXTRA_LIMBS}",
        # Per-limb sums of the terms, least significant first, before carry propagation.
        "sums": """transform(sequence(lowest, array_max(terms.limb) + 7), limb ->
            aggregate(terms, 0L, (added, t) -> if(limb < t.limb OR limb > t.limb + 6, added,
                added + t.sign * bigint(substr(t.digits, int(37 - 6 * (limb - t.limb)), 6)))))""",
        "signum": f"if(aggregate(sums, 0L, (carry, x) -> {build_carry_sql('carry + x')}) < 0, -1, 1)",
        # Limbs of the sum's absolute value, most significant first; element 0 is the carry.
        "limbs": f"""aggregate(sums, array(0L), (done, x) -> concat(
            array({build_carry_sql("done[0] + signum * x")}, pmod(done[0] + signum * x, {_LIMB_BASE})),
            slice(done, 2, size(done))))""",
        # The quotient, followed by a sticky digit that is zero only if the remainder is zero.
        "quotient": f"""aggregate(limbs, struct(0L AS rest, '' AS digits), (q, x) -> struct(
                (q.rest * {_LIMB_BASE} + x) % cnt AS rest,
                q.digits || lpad((q.rest * {_LIMB_BASE} + x) div cnt, 6, '0') AS digits),
            q -> q.digits || int(q.rest > 0))""",
        "size": "double(quotient || 'E' || (6 * lowest - 1))",
    }
    if rounding.value:
        # Three decimal places plus a sticky digit (1 if any later digit is nonzero) resolve ties.
        excess_digits = "int(-6 * lowest - 2)"
        truncated = f"left(quotient, length(quotient) - {excess_digits})"
        unrounded = f"{truncated} || int(rtrim('0', right(quotient, {excess_digits})) != '') || 'E-4'"
        # Values that overflow this decimal type have no fractional part as doubles.
        rounded = (
            f"double({rounding.value}(try_cast({unrounded} AS decimal(38, 4)), 2))"
        )
        result = f"struct(signum * coalesce({rounded}, size) + 0 AS mean, 0 AS {LEADING_DIGITS})"
    else:
        scaled = "quotient || 'E' || (6 * lowest - 1 - floor(log10(size)))"
        leading_digits = f"cast(if(signum < 0, '-', '') || {scaled} AS decimal(38, 36))"
        result = f"struct(signum * size AS mean, {leading_digits} AS {LEADING_DIGITS})"
    for name, step in reversed(steps.items()):
        result = f"transform(array({step}), {name} -> {result})[0]"
    return result
