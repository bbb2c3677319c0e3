"""Brute-force DuckDB reference SQL that defines the expected query results. Assumes tables have unique ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def _classes(ids_query: str) -> str:
    """Build connected-component CTEs for the ids in `ids_query`. `links(one, other)` must hold both directions."""
    return f"""
reached(id, other) AS (
    SELECT id, id FROM ({ids_query}) AS everything(id)
    UNION SELECT id, links.other FROM reached JOIN links ON reached.other = links.one),
classes AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE one = id) AS n_links
    FROM reached GROUP BY id)"""


REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place, len(list) AS size
    FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS sequence
    FROM words),
repeats AS (SELECT *, place + 35 <= size AND count(*) OVER (PARTITION BY sequence) > 1 AS repeated FROM windows),
judged AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats),
stretches AS (
    SELECT doc_id, min(place) AS start, max(place) + 1 AS stop
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS gap FROM judged WHERE removed)
    GROUP BY doc_id, gap),
spans AS (
    SELECT doc_id, list({{'start': start, 'stop': stop}} ORDER BY start) AS removed_spans
    FROM stretches GROUP BY doc_id),
totals AS (
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id)
SELECT totals.*, coalesce(removed_spans, []) AS removed_spans FROM totals LEFT JOIN spans USING (doc_id)
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE lowered AS (SELECT doc_id, {_ascii_lower_sql("text")} AS text FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(list[place:place + 3], ' ') AS shingle
    FROM (SELECT doc_id, list, unnest(generate_series(1, greatest(len(list) - 3, 1))) AS place
          FROM (SELECT doc_id, {_WORDS_SQL} AS list FROM lowered) WHERE len(list) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM overlapping JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
{_classes("SELECT doc_id FROM documents")}
SELECT doc_id, size AS n_shingles, component_id, n_links FROM sizes JOIN classes ON id = doc_id
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END),
{_classes("SELECT vec_id FROM embeddings")}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM classes
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced FROM documents)
WINDOW same AS (PARTITION BY spaced)
"""

URL_VERDICTS = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id, {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(domain || prefix, len(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, len(domain || prefix)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
