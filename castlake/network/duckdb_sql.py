"""Brute-force DuckDB reference implementations of the network queries, used by the tests."""

_VALID_LINKS_CTE = "known AS (FROM film_actors JOIN films USING (film_id) JOIN actors USING (actor_id))"

COSTAR_PAIRS_SQL = f"""
WITH {_VALID_LINKS_CTE}, credits AS (SELECT DISTINCT * FROM known)
SELECT a.actor_id AS actor_id_a, b.actor_id AS actor_id_b, count(*) AS shared_films,
    avg(a.user_rating) AS mean_user_rating, max(a.release_date) AS last_release
FROM credits AS a JOIN credits AS b ON a.film_id = b.film_id AND a.actor_id < b.actor_id
GROUP BY ALL HAVING count(*) >= 2
"""

COSTAR_COMPONENTS_SQL = f"""
WITH RECURSIVE {_VALID_LINKS_CTE},
labels(actor_id, component_id) USING KEY (actor_id) AS (
    SELECT actor_id, actor_id FROM actors
    UNION ALL
    SELECT known.actor_id, min(offer)
    FROM (SELECT film_id, min(component_id) AS offer FROM labels JOIN known USING (actor_id)
          GROUP BY film_id)
    JOIN known USING (film_id) JOIN recurring.labels AS held USING (actor_id)
    WHERE offer < held.component_id GROUP BY ALL
),
totals AS (
    SELECT component_id, count(DISTINCT actor_id) AS actor_count,
        count(DISTINCT film_id) AS film_count
    FROM labels LEFT JOIN known USING (actor_id) GROUP BY ALL
)
SELECT actor_id, totals.* FROM labels JOIN totals USING (component_id)
"""

ACTOR_INFLUENCE_SQL = f"""
WITH RECURSIVE {_VALID_LINKS_CTE},
links AS (
    SELECT film_id, actor_id, count(*) OVER (PARTITION BY actor_id) AS film_count,
        count(*) OVER (PARTITION BY film_id) AS cast_size,
        (SELECT count(DISTINCT actor_id) FROM known) AS everyone
    FROM known
),
steps(step, actor_id, film_count, influence) AS (
    SELECT DISTINCT 0, actor_id, film_count, 1 / everyone FROM links
    UNION ALL
    SELECT step + 1, actor_id, film_count, 0.15 / everyone + 0.85 * sum(received / cast_size)
    FROM links JOIN (
        SELECT step, film_id, sum(influence / steps.film_count) AS received
        FROM steps JOIN links USING (actor_id) WHERE step < 10 GROUP BY ALL
    ) USING (film_id)
    GROUP BY step, actor_id, film_count, everyone
)
SELECT actor_id, film_count, influence FROM steps WHERE step = 10
"""

ACTOR_SEPARATION_SQL = f"""
WITH RECURSIVE {_VALID_LINKS_CTE},
links AS (SELECT film_id, actor_id FROM known WHERE actor_name <> 'Uncredited Ensemble'),
reached(actor_id, separation, nearest_actor_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, actor_id FROM links GROUP BY 1 ORDER BY count(*) DESC, actor_id LIMIT 100)
    UNION ALL
    SELECT costar.actor_id, min(separation) + 1, min(nearest_actor_id)
    FROM reached JOIN links USING (actor_id) JOIN links AS costar USING (film_id)
    WHERE costar.actor_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY 1
)
SELECT actor_id, separation, nearest_actor_id FROM actors LEFT JOIN reached USING (actor_id)
"""
