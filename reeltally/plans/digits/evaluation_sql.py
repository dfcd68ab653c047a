"""DuckDB SQL equivalents of the queries in ``evaluation``."""

_VALID_SCORES = """(
    SELECT *, list_position(s, list_max(s)) - 1 AS predicted,
           ln(list_sum(list_transform(s, lambda x: exp(x - list_max(s))))) AS log_mass
    FROM (SELECT score_id, model_id, image_id, scores::DOUBLE[] AS s FROM class_scores
          WHERE len(scores) = 10 AND len(list_filter(scores, lambda x: isfinite(x))) = 10)
)"""
_LABELLED_SCORES = f"""(
    SELECT c.*, label FROM {_VALID_SCORES} c JOIN digit_images USING (image_id)
    WHERE label BETWEEN 0 AND 9
)"""

LOG_PROBABILITIES = f"""
SELECT score_id, unnest(range(10))::INTEGER AS digit, unnest(s) - list_max(s) - log_mass AS log_prob
FROM {_VALID_SCORES}
"""

MODEL_LOSSES = f"""
SELECT c.model_id, count(label) AS scored, count(*) - count(label) AS skipped,
       avg(log_mass + (list_max(s) - s[label + 1])) AS mean_loss,
       avg((predicted = label)::INTEGER) AS accuracy
FROM class_scores c LEFT JOIN {_LABELLED_SCORES} USING (score_id)
GROUP BY c.model_id
"""

CONFUSION_MATRIX = f"""
SELECT model_id, label, predicted, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id, label) AS label_share,
       count(*) / sum(count(*)) OVER (PARTITION BY model_id, predicted) AS predicted_share
FROM {_LABELLED_SCORES}
GROUP BY model_id, label, predicted
"""
