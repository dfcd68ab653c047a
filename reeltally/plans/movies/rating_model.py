"""Predict the ratings of new and unrated movies from genres, countries, year and popularity.

The model is a ridge regression. Genres and countries are hashed into a fixed number of features,
so unseen categories need no special handling and training is a single aggregation whose size does
not grow with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from reeltally.functions import lists
from reeltally.functions.columns import evaluate_once
from reeltally.functions.numbers import parse_number
from reeltally.plans.movies.cleaning import RATING_RANGE, with_id
from reeltally.sources.tables import read_table

FIRST_NEW_YEAR = 2021
# Years outside this range, such as 0 and 9999, are placeholders and are treated as missing.
_PLAUSIBLE_YEARS = (1880, 2100)
_HASHED_FEATURES = 1024
_RIDGE_PENALTY = 0.05


def _scale_year(year: Column) -> Column:
    return when(year.between(*_PLAUSIBLE_YEARS), (year - 2000) / 10)


def _log_scale(count: Column) -> Column:
    return when(count >= 0, log1p(count))


# The scaling function for each numeric feature.
_FEATURE_SCALERS = {
    "year": _scale_year,
    "rating_count": _log_scale,
    "collect_count": _log_scale,
}


def _add_features(raw: DataFrame) -> DataFrame:
    """Add ``names`` and scaled numeric features; missing values are imputed as 0 and flagged."""
    categories = concat_ws(
        lists.SEPARATOR, *map(lists.or_unknown, ("genres", "countries"))
    )
    features = {"names": lists.trimmed_names(categories)}
    for name, scale in _FEATURE_SCALERS.items():
        value = scale(col(f"{name}_number"))
        features[f"{name}_scaled"] = coalesce(value, lit(0.0))
        features[f"{name}_unknown"] = value.isNull()
    parsed_cols = {f"{name}_number": parse_number(name) for name in _FEATURE_SCALERS}
    return raw.withColumns(parsed_cols).withColumns(features)


def fit_rating_model(training: DataFrame) -> PipelineModel:
    """Fit the model to raw movies whose ``rating_score`` is already numeric."""
    numeric_cols = [
        f"{name}_{suffix}"
        for name in _FEATURE_SCALERS
        for suffix in ("scaled", "unknown")
    ]
    stages = [
        HashingTF(
            inputCol="names",
            outputCol="flags",
            numFeatures=_HASHED_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="flags", outputCol="name_shares", p=1.0),
        VectorAssembler(inputCols=["name_shares", *numeric_cols], outputCol="features"),
        # Unlike LinearRegression, this avoids a second pass to compute an unused training summary.
        GeneralizedLinearRegression(
            labelCol="rating_score", regParam=_RIDGE_PENALTY, aggregationDepth=4
        ),
    ]
    return Pipeline(stages=stages).fit(_add_features(training))


def predict_ratings(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """Add the predicted rating to raw movies as ``estimate``, clamped to the rating range."""
    min_rating, max_rating = map(lit, RATING_RANGE)
    estimate = least(greatest("prediction", min_rating), max_rating)
    return model.transform(_add_features(raw)).select(
        *raw.columns, estimate.alias("estimate")
    )


def predict_new_and_unrated(
    raw: DataFrame, first_new_year: int = FIRST_NEW_YEAR
) -> DataFrame:
    """Train on the rated movies that are not new, and predict ratings for the rest.

    ``rating_score`` is parsed as a number, or null if unrated. If the training set is empty,
    ``estimate`` is null.
    """
    rating = col("rating_score")
    movies = (
        with_id(raw)
        .withColumn("rating_score", evaluate_once(parse_number("rating_score")))
        .withColumn("rating_score", when(rating.between(*RATING_RANGE), rating))
    )
    is_new = (parse_number("year") >= first_new_year).eqNullSafe(True)
    is_training = rating.isNotNull() & ~is_new
    training = movies.filter(is_training)
    to_predict = movies.filter(~is_training)
    if training.isEmpty():
        return to_predict.withColumn("estimate", lit(None).cast("double"))
    return predict_ratings(fit_rating_model(training), to_predict)


def movie_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for movies from 2021 onwards and for those that cleaning drops as unrated."""
    predictions = predict_new_and_unrated(read_table(spark, data_dir, "movies_raw"))
    return predictions.select("movie_id", "title", "rating_score", "estimate")
