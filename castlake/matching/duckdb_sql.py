"""Brute-force DuckDB reference queries for testing duplicate detection."""


def _normalize_text_sql(column: str) -> str:
    return f"nullif(lower(trim(regexp_replace({column}, ' +', ' ', 'g'), ' ')), '')"


DUPLICATE_FILMS_SQL = f"""
SELECT film_id, title, release_date, min(film_id) OVER twins AS keep_id,
    count(*) OVER twins AS group_size
FROM films WHERE release_date IS NOT NULL AND {_normalize_text_sql("title")} IS NOT NULL
WINDOW twins AS (PARTITION BY {_normalize_text_sql("title")}, release_date)
QUALIFY group_size > 1
"""

MERGE_DUPLICATE_ACTORS_SQL = f"""
WITH survivors AS (
    SELECT actor_id, min(actor_id) OVER (PARTITION BY {_normalize_text_sql("actor_name")}) AS survivor
    FROM actors WHERE {_normalize_text_sql("actor_name")} IS NOT NULL
)
SELECT film_id, coalesce(survivor, link.actor_id) AS actor_id, count(*) AS source_links,
    count(*) FILTER (survivor <> link.actor_id) AS moved_links
FROM film_actors AS link LEFT JOIN survivors USING (actor_id) GROUP BY 1, 2
"""

DUPLICATE_USER_CLUSTERS_SQL = """
WITH RECURSIVE clues AS (
    SELECT id, json_array(lower(trim(email, ' '))) AS clue FROM users WHERE contains(email, '@')
    UNION ALL
    SELECT id, json_array(lower(trim(first_name, ' ')), lower(trim(last_name, ' ')), date_of_birth)
    FROM users
    WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND date_of_birth IS NOT NULL
),
matches AS (SELECT a.id, b.id AS other FROM clues AS a JOIN clues AS b USING (clue)),
reach(id, other) AS (
    SELECT id, id FROM users
    UNION SELECT reach.id, matches.other FROM reach JOIN matches ON matches.id = reach.other
)
SELECT id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY id
"""

SIMILAR_CASTS_SQL = """
WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size
    FROM (SELECT DISTINCT * FROM film_actors) QUALIFY size >= 4
)
SELECT a.film_id AS film_id_a, b.film_id AS film_id_b, count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts AS a JOIN casts AS b ON a.actor_id = b.actor_id AND a.film_id < b.film_id
GROUP BY a.film_id, b.film_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

# DuckDB's levenshtein counts bytes (up to four per code point), so it is only used as a prefilter.
SIMILAR_ACTOR_NAMES_SQL = f"""
WITH names AS (
    SELECT {_normalize_text_sql("actor_name")} AS name, min(actor_id) AS actor_id, count(*) AS actors
    FROM actors WHERE length(name) >= 6 GROUP BY 1
),
near AS MATERIALIZED (
    SELECT a.name AS name_a, b.name AS name_b, a.actor_id AS actor_id_a, b.actor_id AS actor_id_b,
        a.actors AS actors_a, b.actors AS actors_b
    FROM names AS a JOIN names AS b ON a.name < b.name
    WHERE CASE WHEN left(a.name, 2) = left(b.name, 2) OR right(a.name, 2) = right(b.name, 2)
        THEN levenshtein(a.name, b.name) <= 4 END
)
SELECT * FROM near WHERE list_bool_or(list_transform(range(length(name_a) + 1), lambda same:
    left(name_a, same) = left(name_b, same) AND (
        substr(name_a, same + 2) = substr(name_b, same + 2)
        OR substr(name_a, same + 2) = substr(name_b, same + 1)
        OR substr(name_a, same + 1) = substr(name_b, same + 2)
    )
))
"""
