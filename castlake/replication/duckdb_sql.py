"""DuckDB reference SQL that gives the tests the expected results of the replication queries."""

from castlake.plans.duckdb_sql import FILM_COLUMNS, FILMS_AFTER_CHANGES


def _fits_length_sql(column: str, max_length: int) -> str:
    return f"coalesce(length(rtrim({column}, ' ')) <= {max_length}, true)"


SEED_DATABASE_SQL = f"""
WITH new_films AS (
    SELECT film_id, row_number() OVER (ORDER BY film_id) AS film_ref, title FROM films
    WHERE {_fits_length_sql("title", 255)} AND {_fits_length_sql("rating", 10)}
        AND coalesce(user_rating BETWEEN 1 AND 5, true)
),
new_actors AS (
    SELECT actor_id, row_number() OVER (ORDER BY actor_id) AS actor_ref, actor_name FROM actors
    WHERE {_fits_length_sql("actor_name", 255)}
)
SELECT 'users' AS table_name, row_number() OVER (ORDER BY id) AS new_key,
    NULL::BIGINT AS film_ref, NULL::BIGINT AS actor_ref, left(email, 100) AS label
FROM users WHERE {_fits_length_sql("first_name", 50)} AND {_fits_length_sql("last_name", 50)} AND {_fits_length_sql("email", 100)}
UNION ALL SELECT 'films', film_ref, NULL, NULL, left(title, 255) FROM new_films
UNION ALL SELECT 'actors', actor_ref, NULL, NULL, left(actor_name, 255) FROM new_actors
UNION ALL
SELECT 'film_category', row_number() OVER (ORDER BY category_id), film_ref, NULL,
    left(category_name, 50)
FROM film_category LEFT JOIN new_films USING (film_id)
WHERE {_fits_length_sql("category_name", 50)} AND (film_id IS NULL OR film_ref IS NOT NULL)
UNION ALL
SELECT DISTINCT 'film_actors', NULL, film_ref, actor_ref, NULL
FROM film_actors JOIN new_films USING (film_id) JOIN new_actors USING (actor_id)
"""

_ENCODED_ROW = r"""
array_to_string(list_transform(list_value(UNPACK(COLUMNS(*)::VARCHAR)), lambda field: coalesce(
    field.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r'),
    '\N'
)), chr(9))"""

_TABLES = ("users", "films", "film_category", "actors", "film_actors")

DUMP_DATABASE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {_ENCODED_ROW} AS line_text FROM {table}"
    for table in _TABLES
)

_BLOCK_LINES = r"""
boundaries AS (FROM dump_lines WHERE line_text = '\.' OR starts_with(line_text, 'COPY ')),
block_lines AS (
    SELECT line.*, regexp_extract(boundary.line_text, '^COPY public\.(\w+) ', 1) AS table_name
    FROM dump_lines AS line ASOF JOIN boundaries AS boundary ON line.line_no >= boundary.line_no
    WHERE line.line_no > boundary.line_no
)"""

_PATTERNS = {
    "BIGINT": r"-?\d+",
    "DECIMAL(5,2)": r"-?\d+(\.\d+)?",
    "DECIMAL(2,1)": r"-?\d+(\.\d+)?",
    "DATE": r"([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d",
    "VARCHAR": "(?s).*",
}


def _restored_table_sql(table: str, **types: str) -> str:
    fields = [
        (name, sql_type, f"fields[{n}]")
        for n, (name, sql_type) in enumerate(types.items(), 1)
    ]
    select_list = ", ".join(
        f"try_cast({field} AS {sql_type}) AS {name}" for name, sql_type, field in fields
    )
    is_parseable = " AND ".join(
        f"({field} IS NULL OR regexp_full_match({field}, '{_PATTERNS[sql_type]}') AND {name} NOT NULL)"
        for name, sql_type, field in fields
    )
    return f"""
    SELECT line_no, table_name, {select_list} FROM decoded
    WHERE table_name = '{table}' AND len(fields) = {len(types)} AND {is_parseable}
    """


_RESTORED_TABLES = (
    _restored_table_sql(
        "users",
        id="BIGINT",
        first_name="VARCHAR",
        last_name="VARCHAR",
        email="VARCHAR",
        date_of_birth="DATE",
    ),
    _restored_table_sql(
        "films",
        film_id="BIGINT",
        title="VARCHAR",
        release_date="DATE",
        price="DECIMAL(5,2)",
        rating="VARCHAR",
        user_rating="DECIMAL(2,1)",
    ),
    _restored_table_sql(
        "film_category", category_id="BIGINT", film_id="BIGINT", category_name="VARCHAR"
    ),
    _restored_table_sql("actors", actor_id="BIGINT", actor_name="VARCHAR"),
    _restored_table_sql("film_actors", film_id="BIGINT", actor_id="BIGINT"),
)

RESTORE_DUMP_SQL = rf"""
WITH {_BLOCK_LINES},
decoded AS (
    SELECT line_no, table_name, list_transform(string_split(line_text, chr(9)), lambda field:
        CASE WHEN field <> '\N' THEN coalesce(array_to_string(list_transform(
            regexp_extract_all(field, '(?s)\\[\\tnr]|.'),
            lambda piece: CASE piece WHEN '\\' THEN '\' WHEN '\t' THEN chr(9)
                WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13) ELSE piece END
        ), ''), '') END
    ) AS fields
    FROM block_lines
)
{" UNION ALL BY NAME ".join(_RESTORED_TABLES)}
"""

VERIFY_BACKUP_SQL = f"""
WITH {_BLOCK_LINES}, live AS ({DUMP_DATABASE_SQL}),
matching AS (FROM live SEMI JOIN block_lines USING (table_name, line_text)),
stale AS (SELECT table_name, line_text FROM block_lines EXCEPT FROM live)
SELECT name AS table_name,
    (SELECT count(*) FROM block_lines WHERE table_name = name) AS backup_lines,
    (SELECT count(*) FROM live WHERE table_name = name) AS live_rows,
    (SELECT count(*) FROM matching WHERE table_name = name) AS matching_rows,
    (SELECT count(*) FROM (FROM live EXCEPT ALL FROM matching) WHERE table_name = name)
    AS only_live,
    (SELECT count(*) FROM stale WHERE table_name = name) AS only_backup
FROM unnest({list(_TABLES)}) AS names(name)
"""

CHECK_KEY_COUNTERS_SQL = r"""
WITH saved AS (
    SELECT table_name, arg_max(
        regexp_extract(line_text, ', (-?\d+),', 1)::BIGINT - ends_with(line_text, 'false);')::INT,
        line_no
    ) AS counter
    FROM (VALUES ('users', 'id'), ('films', 'film_id'), ('film_category', 'category_id'),
                 ('actors', 'actor_id')) AS serials(table_name, key)
    LEFT JOIN dump_lines ON starts_with(
        line_text, 'SELECT pg_catalog.setval(''public.' || table_name || '_' || key || '_seq'','
    )
    GROUP BY table_name
),
live(table_name, key) AS (
    SELECT 'users', id FROM users UNION ALL SELECT 'films', film_id FROM films
    UNION ALL SELECT 'film_category', category_id FROM film_category
    UNION ALL SELECT 'actors', actor_id FROM actors
)
SELECT table_name, counter, max(key) AS highest_live_key,
    CASE WHEN counter IS NOT NULL THEN count(*) FILTER (key > counter) END AS keys_beyond_counter,
    CASE sign(keys_beyond_counter) WHEN 0 THEN 'pass' WHEN 1 THEN 'fail' ELSE 'error' END AS status
FROM saved LEFT JOIN live USING (table_name) GROUP BY table_name, counter
"""

LOAD_DATABASE_TABLES_SQL = """
SELECT *, source_rows - refused_rows AS loaded_rows FROM (
    SELECT 'users' AS table_name, count(*) AS source_rows, 0 AS refused_rows FROM users
    UNION ALL SELECT 'films', count(*), 0 FROM films
    UNION ALL SELECT 'actors', count(*), 0 FROM actors
    UNION ALL
    SELECT 'film_category', count(*),
        count(film_id) FILTER (film_id NOT IN (SELECT film_id FROM films))
    FROM film_category
    UNION ALL
    SELECT 'film_actors', count(*), count(*) - count(DISTINCT (film_id, actor_id)) FILTER (
        film_id IN (SELECT film_id FROM films) AND actor_id IN (SELECT actor_id FROM actors)
    )
    FROM film_actors
)
"""

INCREMENTAL_LOAD_SQL = """
SELECT *, false AS added FROM dest_films
UNION ALL SELECT NULL, *, true FROM films ANTI JOIN dest_films USING (film_id)
"""

_FILM_PAIRS = """
copies AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS dest_rows FROM dest_films
    WHERE film_id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY film_id)
),
pairs AS (
    SELECT film_id, a.film_id IS NOT NULL AS in_source, coalesce(dest_rows, 0) AS dest_rows,
        concat_ws(',',
            CASE WHEN a.title IS DISTINCT FROM b.title THEN 'title' END,
            CASE WHEN a.release_date IS DISTINCT FROM b.release_date THEN 'release_date' END,
            CASE WHEN a.price IS DISTINCT FROM b.price THEN 'price' END,
            CASE WHEN a.rating IS DISTINCT FROM b.rating THEN 'rating' END,
            CASE WHEN a.user_rating IS DISTINCT FROM b.user_rating THEN 'user_rating' END
        ) AS differing
    FROM films AS a FULL JOIN copies AS b USING (film_id)
)"""

UPSERT_FILMS_SQL = f"""
WITH {_FILM_PAIRS}
SELECT films.*,
    CASE WHEN dest_rows = 0 THEN 'inserted' WHEN differing = '' THEN 'unchanged' ELSE 'updated' END
    AS action
FROM films JOIN pairs USING (film_id)
UNION ALL SELECT {FILM_COLUMNS}, 'kept' FROM copies ANTI JOIN films USING (film_id)
"""

RECONCILE_FILMS_SQL = f"""
WITH {_FILM_PAIRS}
SELECT film_id,
    CASE WHEN dest_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
         WHEN differing <> '' THEN 'changed' WHEN dest_rows > 1 THEN 'repeated' END AS status,
    dest_rows,
    CASE WHEN status = 'changed' THEN differing END AS changed_columns
FROM pairs WHERE status IS NOT NULL
"""

RECONCILE_KEY_RANGES_SQL = f"""
WITH per_row AS (
    SELECT film_id, count(*) FILTER (is_source) AS source, count(*) FILTER (NOT is_source) AS dest
    FROM (
        SELECT *, true AS is_source FROM films
        UNION ALL SELECT {FILM_COLUMNS}, false FROM dest_films
    )
    GROUP BY {FILM_COLUMNS}
)
SELECT film_id - (film_id % 100 + 100) % 100 AS range_start, sum(source)::BIGINT AS source_rows,
    sum(dest)::BIGINT AS dest_rows, bool_and(source = dest) AS in_sync
FROM per_row GROUP BY ALL
"""

MERGE_FILM_CHANGES_SQL = f"WITH {FILMS_AFTER_CHANGES} FROM changed_films"

FILMS_AS_OF_SQL = f"""
SELECT {FILM_COLUMNS}
FROM (FROM film_changes WHERE changed_at < '2025-04-01' UNION ALL BY NAME FROM films)
QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'D'
"""

DERIVE_FILM_CHANGES_SQL = f"""
WITH {_FILM_PAIRS}
SELECT row_number() OVER (ORDER BY film_id) AS change_id,
    CASE WHEN dest_rows = 0 THEN 'I' WHEN in_source THEN 'U' ELSE 'D' END AS op, {FILM_COLUMNS}
FROM pairs LEFT JOIN films USING (film_id) WHERE dest_rows = 0 OR NOT in_source OR differing <> ''
"""

FILM_HISTORY_SQL = f"""
WITH states AS (
    SELECT *,
        CASE WHEN op <> 'D' THEN json_array(title, release_date, price, rating, user_rating) END
        AS state
    FROM (SELECT DISTINCT * FROM film_changes UNION ALL SELECT NULL, NULL, 'I', * FROM films)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY film_id ORDER BY change_id NULLS FIRST
    )
)
SELECT {FILM_COLUMNS}, count(state) OVER film AS version_no, changed_at AS valid_from,
    lead(changed_at) OVER film AS valid_to, valid_to IS NULL AS is_current
FROM states
WINDOW film AS (PARTITION BY film_id ORDER BY change_id NULLS FIRST)
QUALIFY op <> 'D'
"""
