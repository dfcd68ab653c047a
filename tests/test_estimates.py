"""Tests comparing estimates from sketches, samples and the rating model with exact results."""

import bisect
import math

import pytest
from pyspark.sql.functions import expr

from reeltally.operators import sketches
from reeltally.plans import words
from reeltally.plans.movies import rating_model
from reeltally.plans.movies.cleaning_sql import CLEAN_MOVIES, MOVIES
from reeltally.sources.tables import SCHEMAS, read_table
from tests.support import run_sql

pytestmark = pytest.mark.usefixtures("uncoalesced")


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    item = expr("if(id % 50 = 0, 'common', if(id % 301 = 0, 'rare', string(id)))")
    df = spark.range(300_000).select(item.alias("item"))
    ((name, estimate, total),) = sketches.frequent_values(df, "item", 0.01).collect()
    assert (name, total) == ("common", 300_000)
    assert abs(estimate - 6000) <= 750


def test_rating_model_beats_mean_baseline_on_new_movies(spark, medium_dir):
    baseline_sql = (
        f"SELECT avg(rating_score) FROM {MOVIES} WHERE coalesce(year, 0) < 2021"
    )
    baseline_mean = run_sql(baseline_sql, medium_dir)[0][0].as_py()
    predictions_df = rating_model.movie_rating_model(spark, medium_dir)
    rated_movies = predictions_df.dropna(subset="rating_score").collect()
    ratings = [movie.rating_score for movie in rated_movies]
    error = math.dist(ratings, [movie.estimate for movie in rated_movies])
    assert len(rated_movies) > 100
    assert error < 0.8 * math.dist(ratings, [baseline_mean] * len(rated_movies))


@pytest.mark.parametrize(
    ("ratings", "wanted"), [([], None), (["8"], 8), (["6", "8"], 7)]
)
def test_rating_model_handles_little_or_no_training_data(spark, ratings, wanted):
    movies = [
        ("1", "T", "Drama", rating, "5", "5", "1999", "X", None, None)
        for rating in ratings
    ]
    unrated = ("2", *[None] * 9)
    raw_df = spark.createDataFrame([*movies, unrated], SCHEMAS["movies_raw"])
    (movie,) = rating_model.predict_new_and_unrated(raw_df).collect()
    assert (movie.movie_id, movie.estimate) == ("2", pytest.approx(wanted, abs=1e-4))
