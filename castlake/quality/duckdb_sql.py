"""DuckDB reference SQL that tests use to verify the exact data quality queries."""

from castlake.catalogue import FILMS, SOURCE_SPECS, SPECS, TEXT
from castlake.plans.duckdb_sql import mart_of

_UNION = "\nUNION ALL\n"

_TESTED_COLUMNS = {
    **{table: SPECS[table].columns for table in ("films", "actors", "film_actors")},
    "film_ratings": FILMS.columns,
}

_UNIQUE_COLUMNS = {"films": "film_id", "actors": "actor_id", "film_ratings": "film_id"}

_FAILURES = [
    *(
        f"SELECT '{table}', '{column}', 'not_null', count(*) - count({column}) FROM {table}"
        for table, columns in _TESTED_COLUMNS.items()
        for column in columns
    ),
    "SELECT 'film_ratings', unnest(['actor_count', 'average_rating']), 'not_null', NULL",
    *(
        f"""SELECT '{table}', '{key}', 'unique', count(*)
        FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count({key}) > 1)"""
        for table, key in _UNIQUE_COLUMNS.items()
    ),
    *(
        f"""SELECT 'film_actors', '{key}', 'relationships', count({key})
        FROM film_actors ANTI JOIN {parent} USING ({key})"""
        for parent, key in (("films", "film_id"), ("actors", "actor_id"))
    ),
    "SELECT unnest(['films_view', 'actors_view', 'film_actors_view']), '*', 'equal_rowcount', 0",
]

QUALITY_REPORT_SQL = f"""
WITH film_ratings AS ({mart_of("films")})
SELECT *, CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END
    AS status
FROM ({_UNION.join(_FAILURES)}) AS tests(table_name, column_name, check_name, failures)
"""

CHECK_NOT_NULL_SQL = _UNION.join(
    f"SELECT row_no, '{column}' AS column_name, film_id FROM dest_films WHERE {column} IS NULL"
    for column in FILMS.columns
)

CHECK_UNIQUE_SQL = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'films' AS table_name, 'film_id' AS column_name, film_id::VARCHAR AS key_value FROM films
    UNION ALL SELECT 'dest_films', 'film_id', film_id::VARCHAR FROM dest_films
    UNION ALL SELECT 'actors', 'actor_id', actor_id::VARCHAR FROM actors
    UNION ALL SELECT 'actors', 'actor_name', actor_name FROM actors
    UNION ALL SELECT 'users', 'email', email FROM users
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT *, count(*) AS failures FROM (
    SELECT 'film_actors' AS table_name, 'film_id' AS column_name, film_id AS missing_key
    FROM film_actors ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'film_category', 'film_id', film_id
    FROM film_category ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'film_scores', 'film_id', film_id
    FROM film_scores ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'daily_stats', 'film_id', film_id
    FROM daily_stats ANTI JOIN films USING (film_id)
    UNION ALL SELECT 'film_actors', 'actor_id', actor_id
    FROM film_actors ANTI JOIN actors USING (actor_id)
    UNION ALL SELECT 'film_scores', 'user_id', user_id
    FROM film_scores ANTI JOIN users ON user_id = id
)
WHERE missing_key IS NOT NULL GROUP BY ALL
"""

CHECK_EQUAL_ROWCOUNT_SQL = """
SELECT if(grouping(release_year) = 1, 'all', 'year') AS scope, release_year,
    count(*) FILTER (is_source) AS source_rows, count(*) FILTER (NOT is_source) AS dest_rows,
    abs(source_rows - dest_rows) AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT year(release_date)::INT AS release_year, true AS is_source FROM films
    UNION ALL SELECT year(release_date)::INT, false FROM dest_films
)
GROUP BY ROLLUP (release_year)
"""

ENFORCE_CONSTRAINTS_SQL = """
WITH checked AS (
    SELECT row_no, film_id, CASE
        WHEN length(rtrim(title, ' ')) > 255 THEN ['too_long', 'title']
        WHEN length(rtrim(rating, ' ')) > 10 THEN ['too_long', 'rating']
        WHEN film_id IS NULL THEN ['not_null', 'film_id']
        WHEN title IS NULL THEN ['not_null', 'title']
        WHEN user_rating NOT BETWEEN 1 AND 5 THEN ['check', 'user_rating']
    END AS fault
    FROM dest_films
),
judged AS (
    SELECT *, coalesce(fault, CASE WHEN row_no > min(row_no) OVER (PARTITION BY film_id, fault)
        THEN ['duplicate_key', 'film_id'] END) AS verdict
    FROM checked
)
SELECT row_no, film_id, verdict[1] AS reason, verdict[2] AS field FROM judged
"""

PROFILE_COLUMNS_SQL = _UNION.join(
    f"""
    SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
        {f"max(length({name}))" if data_type == TEXT else "NULL"}::INT AS max_length
    FROM {spec.name}"""
    for spec in SOURCE_SPECS
    for name, data_type in spec.types.items()
)
