"""DuckDB SQL equivalents of the ``jobs`` output columns that do not depend on a trained model."""

import string

_WORD = r"'[^\x20\x09-\x0D]+'"


def _lower_case(expression: str) -> str:
    return f"translate({expression}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


# Requires a ``held_out`` view listing the document ids excluded from training.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all({_lower_case("coalesce(text, '')")}, {_WORD}) || [' ']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

TEXT_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([words[place : place + 4] FOR place IN range(1, len(words) - 3)]) AS five
    FROM split
),
repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

MATCHING_URL_RULES = f"""
WITH urls AS (
    SELECT page_id, {_lower_case("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT page_id, host, path, arg_max(domain || start, length(domain || start)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start) GROUP BY ALL
"""
