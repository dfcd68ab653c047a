"""DuckDB SQL equivalents of the dense classifier queries in ``scoring``."""

from reeltally.plans.digits.images_sql import NORMALISED_PIXELS, IS_COMPLETE_IMAGE


def _layer_weights_sql(layer: str) -> str:
    return f"""(
        SELECT list({{'bias': bias::DOUBLE, 'weights': weights::DOUBLE[]}} ORDER BY unit)
        FROM net_weights WHERE net = 'mlp' AND layer = '{layer}'
    )"""


_FEATURES = f"""(
    SELECT image_id, label, list_transform(
        units, lambda u: greatest(0, u.bias + list_inner_product(u.weights, inputs))
    ) AS features
    FROM (SELECT *, {NORMALISED_PIXELS} AS inputs, {_layer_weights_sql("fc1")} AS units FROM digit_images WHERE {IS_COMPLETE_IMAGE})
)"""

HIDDEN_FEATURES = f"""
SELECT image_id, features, len(list_filter(features, lambda f: f > 0))::INTEGER AS active_units,
       list_sum(features) AS feature_sum
FROM {_FEATURES}
"""

DENSE_SCORES = f"""
WITH scored AS (
    SELECT image_id, label,
           list_transform(units, lambda u: u.bias + list_inner_product(u.weights, features)) AS s
    FROM (SELECT *, {_layer_weights_sql("fc2")} AS units FROM {_FEATURES})
), shifted AS (
    SELECT *, list_sum(list_transform(s, lambda x: exp(x - list_max(s)))) AS mass FROM scored
)
SELECT image_id, list_position(s, list_max(s)) - 1 AS predicted, 1 / mass AS confidence,
       CASE WHEN label BETWEEN 0 AND 9 THEN ln(mass) + (list_max(s) - s[label + 1]) END AS loss
FROM shifted
"""
