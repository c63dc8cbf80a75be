"""DuckDB reference SQL that tests use to verify the results of the ingest queries.

DuckDB parses unquoted JSON numbers as doubles, so results are only guaranteed up to 15 digits.
"""

from castlake.plans.duckdb_sql import FILM_COLUMNS

# DuckDB accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_SCREENED_CTES = r"""
requests AS (
    SELECT *, coalesce(
        json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ), false) AS is_object,
        CASE entity WHEN 'film' THEN ['title', 'release_date', 'price', 'rating', 'user_rating']
            WHEN 'actor' THEN ['actor_name'] WHEN 'link' THEN ['film_id', 'actor_id']
        END AS required
    FROM (SELECT DISTINCT * FROM api_requests)
),
members AS (
    SELECT seq, member.key, member.type, member.value ->> '$' AS text
    FROM requests, json_each(CASE WHEN is_object THEN payload ELSE '{}' END) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY seq, member.key)
),
bodies AS (SELECT seq, map(list(key), list(text)) AS body FROM members GROUP BY seq),
screened AS (
    SELECT *, list_filter(required, lambda key: NOT map_contains(body, key))[1] AS absent,
        CASE WHEN required IS NULL THEN 'unknown_entity' WHEN NOT is_object THEN 'malformed_json'
             WHEN body IS NULL THEN 'empty_payload' WHEN absent IS NOT NULL THEN 'missing_field'
        END AS fault
    FROM requests LEFT JOIN bodies USING (seq)
)"""


def _parse_field_sql(key: str, pattern: str, sql_type: str) -> str:
    text = f"body['{key}']"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END"


_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_INTEGER = r"-?\d+"
_DATE = r"\d{4}-\d\d-\d\d"

_FILMS_AND_ACTORS_CTES = f"""{_SCREENED_CTES},
film_verdicts AS (
    SELECT seq, body['title'] AS title, body['rating'] AS rating,
        {_parse_field_sql("release_date", _DATE, "DATE")} AS release_date,
        {_parse_field_sql("price", _NUMBER, "DECIMAL(5,2)")} AS price,
        {_parse_field_sql("user_rating", _NUMBER, "DECIMAL(2,1)")} AS user_rating,
        coalesce(fault, CASE
            WHEN release_date IS NULL OR year(release_date) < 1 THEN 'invalid_date'
            WHEN body['price'] IS NOT NULL AND price IS NULL THEN 'invalid_number'
            WHEN body['user_rating'] IS NOT NULL AND user_rating IS NULL THEN 'invalid_number'
            WHEN length(rtrim(title, ' ')) > 255 OR length(rtrim(rating, ' ')) > 10 THEN 'too_long'
            WHEN title IS NULL THEN 'not_null'
            WHEN user_rating NOT BETWEEN 1 AND 5 THEN 'check'
        END) AS reason
    FROM screened WHERE entity = 'film'
),
new_films AS (
    SELECT seq,
        (SELECT coalesce(max(film_id), 0) FROM films) + row_number() OVER (ORDER BY seq) AS film_id,
        left(title, 255) AS title, release_date, price, left(rating, 10) AS rating, user_rating
    FROM film_verdicts WHERE reason IS NULL
),
actor_verdicts AS (
    SELECT seq, body['actor_name'] AS actor_name,
        coalesce(fault, CASE WHEN length(rtrim(actor_name, ' ')) > 255 THEN 'too_long'
                             WHEN actor_name IS NULL THEN 'not_null' END) AS reason
    FROM screened WHERE entity = 'actor'
),
new_actors AS (
    SELECT seq,
        (SELECT coalesce(max(actor_id), 0) FROM actors) + row_number() OVER (ORDER BY seq)
        AS actor_id,
        left(actor_name, 255) AS actor_name
    FROM actor_verdicts WHERE reason IS NULL
)"""


def _links(new_parents_count: bool) -> str:
    return f"""
    link_checks AS (
        SELECT seq, film_id, actor_id, coalesce(fault, CASE
            WHEN body['film_id'] IS NOT NULL AND film_id IS NULL THEN 'invalid_number'
            WHEN body['actor_id'] IS NOT NULL AND actor_id IS NULL THEN 'invalid_number'
            WHEN film_id IS NULL OR actor_id IS NULL THEN 'not_null'
            WHEN film_id NOT IN (SELECT film_id FROM films) AND NOT EXISTS (
                FROM new_films AS new
                WHERE {new_parents_count} AND new.film_id = link.film_id AND new.seq < link.seq
            ) THEN 'foreign_key'
            WHEN actor_id NOT IN (SELECT actor_id FROM actors) AND NOT EXISTS (
                FROM new_actors AS new
                WHERE {new_parents_count} AND new.actor_id = link.actor_id AND new.seq < link.seq
            ) THEN 'foreign_key'
        END) AS early_reason
        FROM (
            SELECT *, {_parse_field_sql("film_id", _INTEGER, "BIGINT")} AS film_id,
                {_parse_field_sql("actor_id", _INTEGER, "BIGINT")} AS actor_id
            FROM screened WHERE entity = 'link'
        ) AS link
    ),
    link_verdicts AS (
        SELECT seq, film_id, actor_id, coalesce(early_reason, CASE
            WHEN stored.film_id IS NOT NULL
                OR seq > min(seq) OVER (PARTITION BY film_id, actor_id, early_reason)
            THEN 'duplicate_key'
        END) AS reason
        FROM link_checks
        LEFT JOIN (SELECT DISTINCT * FROM film_actors) AS stored USING (film_id, actor_id)
    ),
    new_links AS (SELECT seq, film_id, actor_id FROM link_verdicts WHERE reason IS NULL)"""


APPLIED_LOG_CTES = f"{_FILMS_AND_ACTORS_CTES}, {_links(new_parents_count=True)}"

PARSE_RECORDS_SQL = f"""
WITH {_SCREENED_CTES}
SELECT seq, entity, fault AS reason, CASE WHEN fault = 'missing_field' THEN absent END AS field,
    CASE WHEN fault IS NULL THEN len(list_filter(required, lambda key: body[key] IS NULL))::INT END
    AS null_fields
FROM screened
"""

VALIDATE_RECORDS_SQL = f"""
WITH {APPLIED_LOG_CTES},
verdicts AS (
    SELECT * REPLACE (left(title, 255) AS title, left(rating, 10) AS rating), CASE reason
        WHEN 'invalid_date' THEN 'release_date'
        WHEN 'invalid_number'
            THEN if(price IS NULL AND body['price'] IS NOT NULL, 'price', 'user_rating')
        WHEN 'too_long' THEN if(length(rtrim(title, ' ')) > 255, 'title', 'rating')
        WHEN 'not_null' THEN 'title' WHEN 'check' THEN 'user_rating' END AS field
    FROM film_verdicts LEFT JOIN bodies USING (seq)
    UNION ALL BY NAME
    SELECT * REPLACE (left(actor_name, 255) AS actor_name), 'actor_name' AS field
    FROM actor_verdicts
    UNION ALL BY NAME
    SELECT *, nullif(early_reason, 'foreign_key') AS reason,
        CASE WHEN film_id IS NULL AND (reason = 'not_null' OR body['film_id'] IS NOT NULL)
            THEN 'film_id' ELSE 'actor_id' END AS field
    FROM link_checks LEFT JOIN bodies USING (seq)
),
passed AS (
    SELECT seq, title, release_date, price, rating, user_rating, actor_name, film_id, actor_id
    FROM verdicts WHERE reason IS NULL
)
SELECT seq, entity, coalesce(fault, verdicts.reason) AS reason,
    CASE WHEN fault = 'missing_field' THEN absent
         WHEN fault IS NULL AND verdicts.reason IS NOT NULL THEN field END AS field,
    passed.* EXCLUDE (seq)
FROM screened LEFT JOIN verdicts USING (seq) LEFT JOIN passed USING (seq)
"""

CALLER_FAULT_SUMMARY_SQL = f"""
SELECT caller, entity, reason, field, count(*) AS request_count, min(seq) AS first_seq,
    count(*) / sum(count(*)) OVER (PARTITION BY caller, entity) AS share
FROM ({VALIDATE_RECORDS_SQL}) JOIN (SELECT DISTINCT seq, caller FROM api_requests) USING (seq)
GROUP BY 1, 2, 3, 4 QUALIFY reason IS NOT NULL
"""

INGEST_FILMS_SQL = f"""
WITH {_FILMS_AND_ACTORS_CTES}
SELECT seq, reason, new_films.* EXCLUDE (seq) FROM film_verdicts LEFT JOIN new_films USING (seq)
"""

INGEST_ACTORS_SQL = f"""
WITH {_FILMS_AND_ACTORS_CTES}
SELECT seq, reason, new_actors.* EXCLUDE (seq) FROM actor_verdicts LEFT JOIN new_actors USING (seq)
"""

INGEST_FILM_ACTORS_SQL = f"""
WITH {_FILMS_AND_ACTORS_CTES}, {_links(new_parents_count=False)}
SELECT seq, reason, new_links.* EXCLUDE (seq) FROM link_verdicts LEFT JOIN new_links USING (seq)
"""

INGEST_REQUESTS_SQL = f"""
WITH {APPLIED_LOG_CTES},
verdicts AS (
    FROM film_verdicts UNION ALL BY NAME FROM actor_verdicts UNION ALL BY NAME FROM link_verdicts
),
added AS (FROM new_films UNION ALL BY NAME FROM new_actors UNION ALL BY NAME FROM new_links)
SELECT seq, entity, coalesce(fault, reason) AS reason, added.film_id, added.actor_id
FROM screened LEFT JOIN verdicts USING (seq) LEFT JOIN added USING (seq)
"""

INGEST_OUTCOME_SUMMARY_SQL = f"""
SELECT received_at::DATE AS request_date, entity, coalesce(reason, 'accepted') AS outcome,
    count(*) AS request_count, count(DISTINCT caller) AS caller_count,
    count(*) / sum(count(*)) OVER (PARTITION BY request_date, entity) AS share
FROM ({INGEST_REQUESTS_SQL}) JOIN (SELECT DISTINCT seq, received_at, caller FROM api_requests)
    USING (seq)
GROUP BY 1, 2, 3
"""

RETRY_REJECTED_LINKS_SQL = f"""
WITH {APPLIED_LOG_CTES}
SELECT seq, film_id, actor_id, CASE
    WHEN film_id NOT IN (SELECT film_id FROM films UNION SELECT film_id FROM new_films)
        OR actor_id NOT IN (SELECT actor_id FROM actors UNION SELECT actor_id FROM new_actors)
    THEN 'foreign_key'
    WHEN stored.film_id IS NOT NULL OR seq > min(seq) OVER (PARTITION BY film_id, actor_id)
    THEN 'duplicate_key'
    ELSE 'accepted'
END AS outcome
FROM link_verdicts
LEFT JOIN (FROM film_actors UNION SELECT film_id, actor_id FROM new_links) AS stored
    USING (film_id, actor_id)
WHERE reason = 'foreign_key'
"""

_COLUMN_AUDITS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count(seq) AS rows_before, count(*) AS rows_after,
        count(*) FILTER (seq IS NULL AND {column} IS NULL) AS nulls_before,
        count(*) - count({column}) AS nulls_after, min(seq) FILTER ({column} IS NULL) AS first_seq
    FROM all_films""" for column in FILM_COLUMNS.split(", "))

AUDIT_AFTER_INGEST_SQL = f"""
WITH {_FILMS_AND_ACTORS_CTES}, all_films AS (FROM films UNION ALL BY NAME FROM new_films)
SELECT *, if(nulls_after = 0, 'pass', 'fail') AS status FROM ({_COLUMN_AUDITS})
"""

PAYLOAD_KEY_DRIFT_SQL = f"""
WITH {_SCREENED_CTES}
SELECT entity, key AS key_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type)
    END AS json_type,
    count(*) AS request_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
    list_contains(required, key) AS is_required
FROM requests JOIN members USING (seq) WHERE required IS NOT NULL GROUP BY ALL
"""

REPEATED_REQUESTS_SQL = """
SELECT seq, lag(seq) OVER alike AS previous_seq, caller, entity,
    epoch_us(received_at) - lag(epoch_us(received_at)) OVER alike AS gap_micros
FROM (SELECT DISTINCT * FROM api_requests WHERE caller IS NOT NULL AND payload IS NOT NULL)
WINDOW alike AS (PARTITION BY caller, entity, payload ORDER BY received_at, seq)
QUALIFY gap_micros <= 600000000
"""

PURGE_HISTORY_SQL = """
SELECT request_date, if(age > 90, 0, requests) AS live_rows,
    if(age > 90, requests, 0) AS archived_rows, deliveries - requests AS dropped_repeats
FROM (
    SELECT received_at::DATE AS request_date, count(*) AS deliveries,
        count(DISTINCT seq) AS requests, max(request_date) OVER () - request_date AS age
    FROM api_requests GROUP BY 1
)
"""
