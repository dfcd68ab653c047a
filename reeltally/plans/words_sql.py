"""DuckDB SQL equivalents of the exact-count queries in ``words``."""

from reeltally.functions.fragments_sql import split_words

WORD_FREQUENCIES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS place, word, count(*) AS cnt
FROM (SELECT unnest({split_words("line")}) AS word FROM text_lines)
GROUP BY word
"""

TOP_WORDS = f"SELECT place::INTEGER AS place, word, cnt FROM ({WORD_FREQUENCIES}) WHERE place <= 10"
