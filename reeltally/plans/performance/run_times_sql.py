"""DuckDB SQL equivalents of the ``run_times`` queries."""

_RUNS = """(
    SELECT * REPLACE (
        coalesce(workload, 'Unknown') AS workload, if(isfinite(seconds), seconds, NULL) AS seconds
    )
    FROM (SELECT DISTINCT * FROM bench_runs)
)"""

SCALING_REPORT = f"""
WITH means AS (
    SELECT bench_id, config, max(executors) AS executors, count(*) AS runs,
           avg(seconds) AS avg_seconds
    FROM {_RUNS} WHERE seconds IS NOT NULL GROUP BY bench_id, config
)
SELECT m.*,
       CASE WHEN b.avg_seconds > 0 AND m.avg_seconds > 0 AND m.executors >= 1
            THEN b.avg_seconds / m.avg_seconds END AS speedup,
       100 * speedup / m.executors AS efficiency_pct
FROM means m LEFT JOIN means b ON b.bench_id = m.bench_id AND b.config = 'cluster(x1)'
"""

RUN_TIME_SUMMARY = f"""
SELECT workload, config, count(seconds) AS runs, count(*) - count(seconds) AS failed,
       avg(seconds) AS avg_seconds, stddev_samp(seconds) AS stddev_seconds,
       min(seconds) AS min_seconds, median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM {_RUNS}
GROUP BY workload, config
"""

LOCAL_VS_CLUSTER = f"""
WITH on_one_machine AS (
    SELECT bench_id, workload, avg(seconds) AS seconds
    FROM {_RUNS} WHERE seconds > 0 AND config = 'local' GROUP BY ALL
), on_cluster AS (
    SELECT bench_id, workload, executors, avg(seconds) AS seconds
    FROM {_RUNS} WHERE seconds > 0 AND config <> 'local' AND executors >= 1 GROUP BY ALL
)
SELECT workload, executors, count(*) AS sessions, avg(l.seconds) AS local_seconds,
       avg(c.seconds) AS cluster_seconds, local_seconds / cluster_seconds AS speedup
FROM on_one_machine l JOIN on_cluster c USING (bench_id, workload)
GROUP BY workload, executors
"""

AMDAHL_FIT = f"""
WITH fits AS (
    SELECT workload, count(*) AS runs,
           regr_intercept(seconds, 1 / executors) AS a, regr_slope(seconds, 1 / executors) AS b
    FROM {_RUNS} WHERE seconds > 0 AND executors >= 1
    GROUP BY workload HAVING count(DISTINCT executors) > 1
)
SELECT workload, runs, a AS serial_seconds, b AS parallel_seconds,
       CASE WHEN a + b > 0 THEN a / (a + b) END AS serial_fraction,
       CASE WHEN serial_fraction > 0 THEN 1 / serial_fraction END AS max_speedup
FROM fits
"""
