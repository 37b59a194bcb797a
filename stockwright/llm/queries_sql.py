"""DuckDB versions of the corpus queries expressible in SQL. Suitable for small tables only."""

from string import ascii_lowercase, ascii_uppercase

_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _tokenize_sql(table: str, key: str, text: str, pattern: str) -> str:
    return f"""(
    SELECT {key}, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT {key}, regexp_extract_all({text}, {pattern}) AS words FROM {table}))"""


def _word_window_sql(key: str, window_size: int) -> str:
    frame = f"ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING"
    return f"list(word) OVER (PARTITION BY {key} ORDER BY place {frame})"


# Contamination report for exact matches only; proximity matches are excluded.
EXACT_CONTAMINATION = f"""
WITH document_words AS {_tokenize_sql("documents", "doc_id", _LOWER_TEXT, _WORD_PATTERN)},
item_windows AS (
    SELECT item_id, {_word_window_sql("item_id", 10)} AS phrase
    FROM {_tokenize_sql("benchmark", "item_id", _LOWER_TEXT, _WORD_PATTERN)}
    QUALIFY len(phrase) = least(n_words, 10)),
beginnings AS (
    SELECT doc_id, place, unnest([ahead[:size] FOR size IN range(1, len(ahead) + 1)]) AS phrase
    FROM (SELECT *, {_word_window_sql("doc_id", 10)} AS ahead FROM document_words)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS hit
        FROM beginnings JOIN item_windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN})) AS n_words,
    coalesce(words, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH windows AS (
    SELECT *, {_word_window_sql("doc_id", 50)} AS passage
    FROM {_tokenize_sql("documents", "doc_id", _TEXT, _NON_WHITESPACE_PATTERN)}),
judged AS (
    SELECT doc_id, place, word,
        len(passage) = 50 AND min(doc_id) OVER (
            PARTITION BY array_to_string(passage, ' ')) < doc_id AS repeated
    FROM windows),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

ARCHIVE_ROUND_TRIP = """
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_id, NULL) AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS last_id, strlen(payload) AS payload_bytes,
        sha1(payload) AS payload_digest, payload_bytes >= 1000 AND page_id < last_id AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
