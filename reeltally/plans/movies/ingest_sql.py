"""DuckDB SQL equivalents of the ``ingest`` queries, parsing the files with regular expressions."""

CSV_RECORDS = r"""
WITH record_lists AS (
    SELECT file_id,
           regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\r\n])+')[2:] AS records
    FROM movie_files
), field_lists AS (
    SELECT file_id, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,"]*),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS f
    FROM (SELECT file_id, unnest(records) AS record FROM record_lists)
)
SELECT file_id, f[1] AS movie_id, f[2] AS title, f[3] AS genres, f[4] AS rating_score,
       f[5] AS rating_count, f[6] AS collect_count, f[7] AS year, f[8] AS countries,
       f[9] AS directors, f[10] AS summary, len(f) <> 10 AS malformed
FROM field_lists
"""

FILE_AUDIT = f"""
SELECT file_id,
       count(r.malformed) AS records,
       count(*) FILTER (r.malformed) AS malformed,
       count(r.malformed) FILTER (movie_id IS NULL) AS missing_id
FROM movie_files LEFT JOIN ({CSV_RECORDS}) r USING (file_id)
GROUP BY file_id
"""
