"""DuckDB reference queries used by tests to verify the corpus reports that have exact results."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_VERBATIM_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"
_CASELESS_WORDS = rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_windows_sql(table: str, key: str) -> str:
    """Build a query that explodes ``words`` into n-grams (``start``, ``phrase``) of ``size`` words."""
    return f"""
    SELECT {key}, size, unnest(starts) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM {table} WHERE size > 0)
    """


BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
),
docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
sized AS (FROM docs, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.start, d.start + size)) AS word
    FROM ({_word_windows_sql("sized", "doc_id")}) d
    JOIN ({_word_windows_sql("items", "item_id")}) USING (size, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS (SELECT doc_id, {_VERBATIM_WORDS} AS words, 13 AS size FROM documents),
repeats AS (
    FROM ({_word_windows_sql("docs", "doc_id")}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
),
removed AS (SELECT doc_id, unnest(range(start, start + size)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, ruling) AS (VALUES
    ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
urls AS (
    SELECT page_id,
        {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, {_CASELESS_WORDS} AS words, least(len(words), 3) AS size FROM documents
),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_word_windows_sql("docs", "doc_id")})),
sizes AS (
    SELECT doc_id, count(phrase) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sets AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
reach(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT other, origin FROM reach JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""
