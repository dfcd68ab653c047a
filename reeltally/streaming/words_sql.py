"""DuckDB SQL equivalent of the final result of the ``words`` streaming job."""

from reeltally.functions.fragments_sql import split_words

WORD_COUNTS = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({split_words("text")}) AS word FROM documents)
GROUP BY word
"""
