"""Helpers for formatting small job reports and writing them to the ``reeltally`` logger."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

log = logging.getLogger("reeltally")


def format_rows(rows: Sequence[Row]) -> str:
    """Format a small set of rows as an aligned text table with a header."""
    if not rows:
        return "(no rows)"
    lines = [list(rows[0].asDict())]
    lines += [
        ["NULL" if v is None else str(v).replace("\n", "\\n") for v in row]
        for row in rows
    ]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def format_bar_chart(durations: Mapping[str, float], width: int = 40) -> str:
    """Format labelled durations in seconds as a bar chart, scaling the longest bar to ``width``."""
    max_seconds = max(durations.values(), default=0)
    label_width = max(map(len, durations), default=0)
    return "\n".join(
        f"{label:{label_width}}  {'#' * round(width * seconds / (max_seconds or 1)):{width}}  {seconds:.3f} s"
        for label, seconds in durations.items()
    )


def log_rows(title: str, rows: Sequence[Row]) -> None:
    """Log a small set of rows as a table with a title."""
    log.info("%s\n%s", title, format_rows(rows))


def print_rows(df: DataFrame, max_rows: int, width: int = 0) -> None:
    """Print up to ``max_rows`` rows, noting if more exist; a nonzero ``width`` truncates values."""
    df.show(max_rows, truncate=width or False)
