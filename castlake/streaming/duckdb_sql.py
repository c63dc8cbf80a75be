"""DuckDB batch queries that compute the expected final output of each streaming job for tests."""

from castlake.ingest.duckdb_sql import APPLIED_LOG_CTES
from castlake.plans.duckdb_sql import FILMS_AFTER_CHANGES, RATING_CATEGORY

STREAM_INGEST_SQL = f"""
WITH {APPLIED_LOG_CTES}
SELECT seq, 'films' AS table_name, * EXCLUDE (seq) FROM new_films
UNION ALL BY NAME SELECT 'actors' AS table_name, * FROM new_actors
UNION ALL BY NAME SELECT 'film_actors' AS table_name, * FROM new_links
"""

REFRESH_ON_INGEST_SQL = f"""
WITH {APPLIED_LOG_CTES},
casts AS (
    SELECT film_id, string_agg(actor_name, ', ' ORDER BY actor_name) AS actors
    FROM (FROM film_actors UNION ALL BY NAME FROM new_links)
    JOIN (FROM actors UNION ALL BY NAME FROM new_actors) USING (actor_id)
    GROUP BY film_id
)
SELECT film.* EXCLUDE (seq), {RATING_CATEGORY} AS rating_category, casts.actors
FROM (FROM films UNION ALL BY NAME FROM new_films) AS film LEFT JOIN casts USING (film_id)
"""

STREAM_APPLY_CHANGES_SQL = f"""
WITH {FILMS_AFTER_CHANGES}
FROM final_states WHERE NOT deleted
UNION ALL BY NAME SELECT film_id, deleted, last_change_id FROM final_states WHERE deleted
"""

STREAM_REQUEST_COUNTS_SQL = """
SELECT date_trunc('hour', received_at) AS hour_start, entity, count(*) AS request_count,
    count(*) FILTER (chars = 0) AS empty_count, sum(chars)::BIGINT AS total_chars,
    max(chars)::INT AS max_chars
FROM (SELECT DISTINCT *, coalesce(length(payload), 0) AS chars FROM api_requests) GROUP BY ALL
"""

STREAM_CALLER_SESSIONS_SQL = """
WITH calls AS (
    SELECT *, coalesce(
        received_at > lag(received_at) OVER (PARTITION BY caller ORDER BY received_at)
            + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM (SELECT DISTINCT * FROM api_requests WHERE caller IS NOT NULL)
)
SELECT caller, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS request_count, count(*) FILTER (entity = 'film') AS film_requests,
    count(*) FILTER (entity = 'actor') AS actor_requests,
    count(*) FILTER (entity = 'link') AS link_requests
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY caller ORDER BY received_at) AS run FROM calls)
GROUP BY caller, run
"""

STREAM_AVERAGE_RATING_SQL = """
SELECT film_id, count(*) AS user_count, avg(score) AS average_rating,
    CASE WHEN sum(score) >= 4.5 * count(*) THEN 'Excellent'
         WHEN sum(score) >= 4 * count(*) THEN 'Good'
         WHEN sum(score) >= 3 * count(*) THEN 'Average' ELSE 'Poor' END AS rating_category,
    max(scored_at) AS last_scored_at
FROM (
    FROM film_scores WHERE user_id IS NOT NULL AND film_id IS NOT NULL AND score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, film_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
GROUP BY film_id
"""

STREAM_QUALITY_MONITOR_SQL = """
SELECT score_date, check_name, rows_checked, failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    UNPIVOT (
        SELECT scored_at::DATE AS score_date, count(*) AS rows_checked,
            count(*) - count(film_id) AS film_id_not_null,
            count(*) - count(user_id) AS user_id_not_null,
            count(*) - count(score) AS score_not_null,
            count(*) FILTER (score NOT BETWEEN 1 AND 5) AS score_range,
            count(film_id) FILTER (film_id NOT IN (SELECT film_id FROM films)) AS film_exists,
            count(user_id) FILTER (user_id NOT IN (SELECT id FROM users)) AS user_exists
        FROM (SELECT DISTINCT * FROM film_scores) GROUP BY 1
    ) ON COLUMNS(* EXCLUDE (score_date, rows_checked)) INTO NAME check_name VALUE failures
)
"""
