"""DuckDB reference SQL that gives the tests the expected results of the exact reports."""

from castlake.plans.duckdb_sql import CAST_OF_FILM, RATING_CATEGORY, VALID_SCORES

_CATEGORIES = "(SELECT DISTINCT film_id, category_name FROM film_category)"

_STATUS_NAME = "MAP {'A': 'Active', 'I': 'Inactive', 'P': 'Pending'}[status]"

ACTOR_SUMMARY_SQL = """
SELECT actor_id, actor_name, count(film_id) AS film_count,
    count(*) FILTER (user_rating >= 4.5) AS excellent_count,
    min(release_date) AS first_release, max(release_date) AS last_release,
    avg(user_rating) AS mean_user_rating,
    array_to_string(
        (list(title ORDER BY user_rating DESC, film_id) FILTER (user_rating IS NOT NULL))[:3], ' | '
    ) AS best_titles
FROM actors LEFT JOIN (film_actors JOIN films USING (film_id)) USING (actor_id)
GROUP BY actor_id, actor_name
"""

CATEGORY_RATINGS_SQL = f"""
SELECT category_name, {RATING_CATEGORY} AS rating_category, count(*) AS film_count,
    count(*) / sum(count(*)) OVER (PARTITION BY category_name) AS share, avg(price) AS mean_price
FROM {_CATEGORIES} JOIN films USING (film_id) GROUP BY 1, 2
"""

TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH {VALID_SCORES},
entrants AS (
    SELECT *, (SELECT count(*) FROM valid_scores WHERE film_id = films.film_id) AS score_count
    FROM films JOIN {_CATEGORIES} USING (film_id) WHERE user_rating IS NOT NULL
)
SELECT category_name,
    row_number() OVER (
        PARTITION BY category_name ORDER BY user_rating DESC, score_count DESC, film_id
    )::INT AS place,
    film_id, title, user_rating, score_count, {CAST_OF_FILM} AS actors
FROM entrants AS film QUALIFY place <= 10
"""

CATALOG_SUBTOTALS_SQL = f"""
SELECT grouping(decade, rating, rating_category)::INT AS total_level, decade, rating,
    rating_category, count(*) AS film_count, sum(links)::BIGINT AS link_count,
    sum(price)::DECIMAL(22,2) AS total_price, avg(user_rating) AS mean_user_rating
FROM (
    SELECT *, (floor(year(release_date) / 10) * 10)::INT AS decade,
        {RATING_CATEGORY} AS rating_category,
        (SELECT count(*) FROM film_actors WHERE film_id = films.film_id) AS links
    FROM films
)
GROUP BY CUBE (decade, rating, rating_category) HAVING count(*) > 0
"""

_TOTALS = """
sum(sales)::DECIMAL(22,2) AS total_sales, sum(orders)::BIGINT AS total_orders,
sum(customers)::BIGINT AS total_customers"""

SUM_METRICS_SQL = f"SELECT stat_date, {_TOTALS} FROM daily_stats GROUP BY stat_date"

MAP_CODES_SQL = f"""
SELECT film_id, stat_date, outlet, status, {_STATUS_NAME} AS status_name FROM daily_stats
"""

MONTHLY_SALES_REPORT_SQL = f"""
WITH months AS (
    SELECT date_trunc('month', stat_date)::DATE AS month_start, {_STATUS_NAME} AS status_name,
        if(films.film_id IS NULL, 'Unknown', {RATING_CATEGORY}) AS rating_category,
        {_TOTALS}, count(DISTINCT daily_stats.film_id) AS film_count
    FROM daily_stats LEFT JOIN films USING (film_id) WHERE stat_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT this.*, (this.total_sales - prior.total_sales)::DECIMAL(23,2) AS sales_change
FROM months AS this LEFT JOIN months AS prior
    ON prior.month_start + INTERVAL 1 MONTH = this.month_start
    AND prior.status_name IS NOT DISTINCT FROM this.status_name
    AND prior.rating_category = this.rating_category
"""

SALES_AT_LIST_PRICE_SQL = """
WITH days AS (
    SELECT day.film_id, stat_date, max(change_id) AS change_id
    FROM (SELECT DISTINCT film_id, stat_date FROM daily_stats) AS day
    LEFT JOIN film_changes AS change ON change.film_id = day.film_id AND changed_at < stat_date
    GROUP BY ALL
),
prices AS (
    SELECT days.film_id, stat_date,
        CASE WHEN op IS NULL THEN films.price WHEN op <> 'D' THEN change.price END AS price
    FROM days LEFT JOIN films USING (film_id)
    LEFT JOIN (SELECT DISTINCT * FROM film_changes) AS change USING (change_id)
),
priced AS (
    SELECT *, price + sales + orders IS NOT NULL AS is_priced
    FROM daily_stats JOIN prices USING (film_id, stat_date)
)
SELECT film_id, date_trunc('month', stat_date)::DATE AS month_start,
    count(*) FILTER (is_priced) AS priced_rows, count(*) FILTER (NOT is_priced) AS unpriced_rows,
    coalesce(sum(sales) FILTER (is_priced), 0)::DECIMAL(28,2) AS total_sales,
    coalesce(sum(orders * price) FILTER (is_priced), 0)::DECIMAL(28,2) AS list_value,
    (list_value - total_sales)::DECIMAL(28,2) AS discount
FROM priced GROUP BY 1, 2
"""

SELECT_COLUMNS_SQL = """
SELECT id, coalesce(first_name || ' ' || last_name, first_name, last_name) AS name,
    CASE WHEN date_of_birth <= DATE '2025-07-01'
        THEN date_sub('year', date_of_birth, DATE '2025-07-01')::INT END AS age
FROM users
"""

AUDIENCE_BY_AGE_SQL = f"""
WITH {VALID_SCORES}
SELECT category_name, CASE WHEN age BETWEEN 0 AND 109 THEN (age // 10 * 10)::INT END AS age_group,
    count(*) AS score_count, count(DISTINCT user_id) AS user_count, avg(score) AS mean_score
FROM (
    SELECT *, year(scored_at) - year(date_of_birth) AS age
    FROM valid_scores JOIN users ON user_id = id JOIN {_CATEGORIES} USING (film_id)
)
GROUP BY 1, 2
"""
