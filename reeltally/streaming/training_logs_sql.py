"""DuckDB SQL equivalent of the final result of the ``training_logs`` streaming job."""

EPOCH_PROGRESS = """
SELECT job_id, attempt, epoch, count(*) AS batches, sum(batch_size)::BIGINT AS samples,
       avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       coalesce(bool_or(NOT isfinite(loss)), false) AS diverged,
       max(logged_at) AS last_logged_at
FROM (SELECT DISTINCT * FROM batch_losses)
GROUP BY job_id, attempt, epoch
"""
