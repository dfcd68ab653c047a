"""Query registry: functions that take ``(spark, data_dir)`` and read a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.plans import circle, words
from reeltally.plans.digits import evaluation, scoring
from reeltally.plans.movies import (
    breakdowns,
    catalog,
    charts,
    cleaning,
    genre_rules,
    imports,
    ingest,
    profiling,
    rating_model,
    scripts,
)
from reeltally.plans.performance import executor_scaling, run_times, training_logs
from reeltally.streaming import deliveries
from reeltally.streaming import genres as live_genres
from reeltally.streaming import movies as live_movies
from reeltally.streaming import training_logs as live_training_logs
from reeltally.streaming import words as live_words

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(ingest, imports, profiling, cleaning),
    *(genre_rules, charts, scripts, breakdowns, catalog, rating_model),
    *(words, circle, executor_scaling, run_times, training_logs),
    *(deliveries, live_genres, live_movies, live_words, live_training_logs),
)


def named_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
