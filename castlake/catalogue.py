"""Table specifications for the film catalogue and its related logs."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from castlake.schema import ForeignKey, TableSpec

KEY = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
PRICE = DecimalType(5, 2)
SCORE = DecimalType(2, 1)

SCORE_RANGE = (1, 5)

USERS = TableSpec(
    "users",
    {
        "id": KEY,
        "first_name": TEXT,
        "last_name": TEXT,
        "email": TEXT,
        "date_of_birth": DATE,
    },
    primary_key=("id",),
    serial="id",
    max_length={"first_name": 50, "last_name": 50, "email": 100},
)

FILMS = TableSpec(
    "films",
    {
        "film_id": KEY,
        "title": TEXT,
        "release_date": DATE,
        "price": PRICE,
        "rating": TEXT,
        "user_rating": SCORE,
    },
    primary_key=("film_id",),
    serial="film_id",
    not_null=("title",),
    max_length={"title": 255, "rating": 10},
    ranges={"user_rating": SCORE_RANGE},
)

FILM_CATEGORY = TableSpec(
    "film_category",
    {"category_id": KEY, "film_id": KEY, "category_name": TEXT},
    primary_key=("category_id",),
    serial="category_id",
    not_null=("category_name",),
    max_length={"category_name": 50},
    foreign_keys=(ForeignKey("film_id", "films", "film_id"),),
)

ACTORS = TableSpec(
    "actors",
    {"actor_id": KEY, "actor_name": TEXT},
    primary_key=("actor_id",),
    serial="actor_id",
    not_null=("actor_name",),
    max_length={"actor_name": 255},
)

FILM_ACTORS = TableSpec(
    "film_actors",
    {"film_id": KEY, "actor_id": KEY},
    primary_key=("film_id", "actor_id"),
    foreign_keys=(
        ForeignKey("film_id", "films", "film_id"),
        ForeignKey("actor_id", "actors", "actor_id"),
    ),
)

# Logs with an ID column may contain duplicate deliveries; rows with the same ID are identical.
API_REQUESTS = TableSpec(
    "api_requests",
    {"seq": KEY, "received_at": TIME, "caller": TEXT, "entity": TEXT, "payload": TEXT},
)

_CHANGE = {"change_id": KEY, "changed_at": TIME, "op": TEXT}
FILM_CHANGES = TableSpec("film_changes", {**_CHANGE, **FILMS.types})
ACTOR_CHANGES = TableSpec("actor_changes", {**_CHANGE, **ACTORS.types})
FILM_ACTOR_CHANGES = TableSpec("film_actor_changes", {**_CHANGE, **FILM_ACTORS.types})

# Maps each mutable table to its change log. All three logs share a global commit order.
CHANGE_LOGS = {
    FILMS.name: FILM_CHANGES.name,
    ACTORS.name: ACTOR_CHANGES.name,
    FILM_ACTORS.name: FILM_ACTOR_CHANGES.name,
}

FILM_SCORES = TableSpec(
    "film_scores",
    {
        "score_id": KEY,
        "user_id": KEY,
        "film_id": KEY,
        "score": SCORE,
        "scored_at": TIME,
    },
)

DAILY_STATS = TableSpec(
    "daily_stats",
    {
        "film_id": KEY,
        "stat_date": DATE,
        "outlet": TEXT,
        "status": TEXT,
        "sales": DecimalType(12, 2),
        "orders": IntegerType(),
        "customers": IntegerType(),
    },
)

DEST_FILMS = TableSpec("dest_films", {"row_no": KEY, **FILMS.types})

DUMP_LINES = TableSpec("dump_lines", {"line_no": KEY, "line_text": TEXT})

# Source database tables in foreign key dependency order (parents first).
SOURCE_SPECS = (USERS, FILMS, FILM_CATEGORY, ACTORS, FILM_ACTORS)
SOURCE_TABLES = tuple(spec.name for spec in SOURCE_SPECS)

_CHANGE_SPECS = (FILM_CHANGES, ACTOR_CHANGES, FILM_ACTOR_CHANGES)
_OTHER_SPECS = (API_REQUESTS, FILM_SCORES, DAILY_STATS, DEST_FILMS, DUMP_LINES)
SPECS = {spec.name: spec for spec in SOURCE_SPECS + _CHANGE_SPECS + _OTHER_SPECS}
