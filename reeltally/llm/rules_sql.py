"""DuckDB SQL implementation of the quality rules, evaluating every rule on every document."""

RULE_VERDICTS = r"""
WITH split AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        len(string_split(body, chr(10))) AS all_lines
    FROM documents
), windows AS (
    SELECT doc, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1),
            lambda i: words[i] || ' ' || words[i + 1] || ' ' || words[i + 2])) AS phrase
    FROM split
), repeated AS (
    SELECT doc, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1
), covered AS (
    SELECT doc, count(DISTINCT word) AS n
    FROM (SELECT doc, unnest([start, start + 1, start + 2]) AS word FROM repeated)
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT (base_failed
        OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
        OR 10 * n_symbols > n_words
        OR 2 * n_dup_lines > len(lines)
        OR 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars
        OR 10 * len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) < 7 * n_words
        OR 10 * len(regexp_extract_all(body, '\n[ \t]*[-*•‣◦] ')) > 9 * all_lines
        OR 10 * len(regexp_extract_all(body, '(?m)([.]{3}|…)\r?$')) > 3 * (all_lines + 2)
        OR regexp_matches(body, 'orem [Ii]psum')) AS kept
FROM split LEFT JOIN covered USING (doc)
"""
