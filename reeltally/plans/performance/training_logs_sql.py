"""DuckDB SQL equivalents of the ``training_logs`` queries."""

_LATEST_ATTEMPTS = """(
    SELECT DISTINCT * FROM batch_losses QUALIFY attempt = max(attempt) OVER (PARTITION BY job_id)
)"""

EPOCH_LOSSES = f"""
SELECT job_id, epoch, shard, count(*) AS batches, sum(batch_size)::BIGINT AS samples,
       count(*) - count(*) FILTER (isfinite(loss)) AS bad_batches,
       avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       sum(loss * batch_size) FILTER (isfinite(loss))
           / nullif(sum(batch_size) FILTER (isfinite(loss)), 0) AS weighted_loss,
       sum(seconds) FILTER (isfinite(seconds)) AS seconds
FROM {_LATEST_ATTEMPTS}
GROUP BY job_id, epoch, shard
"""

LOSS_CURVES = f"""
SELECT job_id, epoch, count(DISTINCT shard) AS workers,
       avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       avg(loss) FILTER (isfinite(loss) AND shard = 0) AS printed_loss,
       max(shard_seconds) AS slowest_seconds,
       printed_loss - mean_loss AS printed_gap
FROM (
    SELECT *, sum(seconds) FILTER (isfinite(seconds)) OVER (PARTITION BY job_id, epoch, shard)
                  AS shard_seconds
    FROM {_LATEST_ATTEMPTS}
)
GROUP BY job_id, epoch
"""

WORLD_SIZE_SPEEDUP = """
WITH steps AS (
    SELECT experiment_id, world_size, job_id, sum(batch_size) AS samples, max(seconds) AS seconds
    FROM (SELECT DISTINCT * FROM batch_losses WHERE seconds > 0 AND isfinite(seconds))
    GROUP BY experiment_id, world_size, job_id, attempt, epoch, batch
), totals AS (
    SELECT experiment_id, world_size, count(DISTINCT job_id) AS jobs,
           sum(samples)::BIGINT AS samples, sum(seconds) AS seconds
    FROM steps GROUP BY experiment_id, world_size
)
SELECT t.*,
       CASE WHEN b.samples > 0 AND t.world_size >= 1
            THEN (t.samples / t.seconds) / (b.samples / b.seconds) END AS speedup,
       100 * speedup / t.world_size AS efficiency_pct
FROM totals t LEFT JOIN totals b ON b.experiment_id = t.experiment_id AND b.world_size = 1
"""

STRAGGLER_STATS = """
WITH used AS (SELECT DISTINCT * FROM batch_losses WHERE seconds > 0 AND isfinite(seconds)),
     steps AS (SELECT job_id, attempt, epoch, batch, max(seconds) AS lasts FROM used GROUP BY ALL)
SELECT job_id, shard, count(*) AS steps, count(*) FILTER (seconds >= lasts) AS slowest_steps,
       sum(seconds) AS busy_seconds, sum(lasts - seconds) AS wait_seconds,
       wait_seconds / sum(lasts) AS wait_share
FROM used JOIN steps USING (job_id, attempt, epoch, batch)
GROUP BY job_id, shard
"""
