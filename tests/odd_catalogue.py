"""Edge-case test data for the catalogue. All names, addresses and malformed lines are synthetic."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from castlake.catalogue import SPECS
from tests.support import at, film

LARGE_KEY = 2**62 + 1
SPECIAL_CHARS_TEXT = "tab\tline\nreturn\r\\N \\t 'é' \"🎬\" "

USERS = [
    (-4, "Ada", "Lind", "ada@example.test", date(1990, 7, 1)),
    (1, " ADA ", "lind", "second@example.test", date(1990, 7, 1)),
    (2, None, "Lind", " Second@Example.test ", date(1990, 7, 2)),
    (3, "Bo", None, "none", date(2025, 7, 2)),
    (4, None, None, "none", None),
    (5, "", "", "", date(1900, 1, 1)),
    (6, "", "", None, date(1900, 1, 1)),
    (7, "x" * 51, "Long", "long@example.test", date(2000, 2, 29)),
    (LARGE_KEY, "Cy", "Dale", "c@example.test" + " " * 100, date(2025, 7, 1)),
]

FILMS = [
    film(-150, "Below Zero", "0001-01-01", "-0.50", "", "1.0"),
    film(1, "Dunkirk", score="5.0"),
    film(2, "dunkirk ", score="4.5"),
    film(3, "The Last Tide of Velmora", "1999-12-31", "0.00", "12+ ", "4.4"),
    film(4, SPECIAL_CHARS_TEXT, None, None, None, "4.0"),
    film(5, "", "2001-01-01", "999.99", "\\N", "3.9"),
    film(6, " ", "2001-01-01", score="3.0"),
    film(7, "🎬" * 255 + "  ", score="2.9"),
    film(8, "Unscored", score=None),
    film(9, "x" * 256, score="5.5"),
    film(250, "In Sync"),
    film(LARGE_KEY, "Far Away", "9999-12-31"),
]

FILM_CATEGORIES = [
    (1, 1, "Farce"),
    (2, 1, "Farce"),
    (3, 1, "farce"),
    (4, 2, "Farce "),
    (5, 2, "Farce"),
    (6, None, "Essay"),
    (7, 404, "Essay"),
    (8, 8, "Essay"),
    (9, 9, ""),
    (LARGE_KEY, 4, "É" * 51),
]

ACTORS = [
    (-1, "Zed Marlow"),
    (1, "Ada Quill"),
    (2, " ada  QUILL"),
    (3, "Ada Quilll"),
    (4, "Ada Qu🎬ll"),
    (5, ""),
    (6, " "),
    (7, "Uncredited Ensemble"),
    (8, "Ada Qiull"),
    (9, SPECIAL_CHARS_TEXT),
    (10, "y" * 256),
    (LARGE_KEY, "Ada Quill"),
]

ACTOR_IDS_BY_FILM = {
    1: [-1, 1, 2, 7, LARGE_KEY],
    2: [1, 2, 7, LARGE_KEY],
    4: [404],
    5: [-1, 404, 7],
    6: [5],
    7: [5, 6, 9],
    8: [1, 7, -1, 3],
    9: [9, 10],
    404: [1, 2, 7, 404],
    500: [3],
}


def make_film_payload(**overrides) -> str:
    defaults = {
        "title": "New",
        "release_date": "2020-02-29",
        "price": 1.5,
        "rating": "ALL",
        "user_rating": 4,
    }
    return json.dumps({**defaults, **overrides})


def make_link_payload(film_id, actor_id) -> str:
    return json.dumps({"film_id": film_id, "actor_id": actor_id})


API_REQUESTS = [
    (-5, at("01-01 23:59:59"), "a", "link", make_link_payload(LARGE_KEY + 1, 1)),
    (1, at("01-02 00:00:00"), "a", "film", make_film_payload()),
    (1, at("01-02 00:00:00"), "a", "film", make_film_payload()),
    (2, at("01-02 00:10:00"), "a", "film", make_film_payload()),
    (3, at("01-02 00:20:00.000001"), "a", "film", make_film_payload()),
    (
        4,
        at("01-02 00:50:00.000001"),
        "a",
        "link",
        make_link_payload(LARGE_KEY + 1, LARGE_KEY + 1),
    ),
    (
        5,
        at("01-02 01:20:00.000002"),
        "a",
        "link",
        make_link_payload(LARGE_KEY + 1, LARGE_KEY + 1),
    ),
    (
        6,
        at("03-09 02:30:00"),
        None,
        "actor",
        ' {"actor_name": 1, "actor_name": "\\u00e9"}\n',
    ),
    (7, at("03-09 02:30:00"), "A", "link", make_link_payload(str(LARGE_KEY + 1), 1)),
    (8, at("03-09 02:30:00"), "A", "link", make_link_payload(str(LARGE_KEY + 1), 1)),
    (9, at("03-09 03:05:00"), "A", "link", make_link_payload(1, 1)),
    (10, at("04-01 12:00:00"), "", "link", make_link_payload(1.0, None)),
    (11, at("04-01 12:00:00"), "", "link", make_link_payload(1, None)),
    (12, at("04-01 12:00:00"), "", "link", make_link_payload(404, 1)),
    (13, at("04-01 12:00:00"), "", "Film", make_film_payload()),
    (14, at("04-01 12:00:00"), "b", "film", None),
    (15, at("04-01 12:00:00"), "b", "film", ""),
    (16, at("04-01 12:00:00"), "b", "film", "{ }"),
    (
        17,
        at("04-01 12:00:00"),
        "b",
        "film",
        '{"title": null, "meta": {"price": [1]}, "": true}',
    ),
    (
        18,
        at("04-01 12:00:00"),
        "b",
        "film",
        make_film_payload(price=None, rating=12, user_rating="0.95"),
    ),
    (
        19,
        at("04-01 12:00:00"),
        "b",
        "film",
        make_film_payload(release_date="2021-02-29", price="x"),
    ),
    (
        20,
        at("04-01 12:00:00"),
        "b",
        "film",
        make_film_payload(price=999.995, title=None),
    ),
    (
        21,
        at("04-01 12:00:00"),
        "b",
        "film",
        make_film_payload(title=None, user_rating=9),
    ),
    (22, at("04-01 12:00:00"), "b", "film", make_film_payload(user_rating=5.05)),
    (23, at("04-01 12:00:00"), "b", "actor", json.dumps({"actor_name": "z" * 256})),
    (24, at("04-01 12:00:00"), "b", "actor", '{"actor_name": "Cut",}'),
    (
        LARGE_KEY,
        at("04-02 00:00:00"),
        "b",
        "film",
        make_film_payload(rating="ALL" + " " * 20),
    ),
]

DUMP_LINES = [
    "1\tbefore any block",
    "COPY public.actors (actor_id, actor_name) FROM stdin;",
    "1\tAda Quill",
    "1\tAda Quill",
    "5\t",
    "2\t\\\\N \\\\\\t \\x \\\\n\\",
    "\\N\t\\N",
    "",
    "3\ttoo\tmany",
    " 4\tpadded key",
    "9223372036854775808\ttoo large",
    "COPY public.films (film_id, title, release_date, price, rating, user_rating) FROM stdin;",
    "250\tIn Sync\t2020-01-01\t9.99\tALL\t4.0",
    "2\tNo Such Day\t2021-02-29\t9.99\tALL\t4.0",
    "3\tToo Dear\t\\N\t1000.00\tALL\t4.0",
    "4\tCheap\t\\N\t-3\t\t9.9",
    "\\.",
    "5\tafter the end\t\\N\t\\N\t\\N\t\\N",
    "SELECT pg_catalog.setval('public.films_film_id_seq', 3, true);",
    "SELECT pg_catalog.setval('public.films_film_id_seq', 300, true);",
    "SELECT pg_catalog.setval('public.users_id_seq', 1, false);",
    "COPY public.films_old (film_id, actor_id) FROM stdin;",
    "1\t1",
    "COPY public.actors (actor_id, actor_name) FROM stdin;",
    "7\tUncredited Ensemble",
    "COPY other.actors (actor_id, actor_name) FROM stdin;",
    "8\tElsewhere",
    "COPY public.film_actors (film_id, actor_id) FROM stdin;",
    "1\t-1",
]

DEST_FILMS = [
    film(1, None),
    film(1, "Dunkirk", score="5.0"),
    film(1, "Dunkirk", score="5.0"),
    film(2, "dunkirk", price=None, score="4.5"),
    film(4, SPECIAL_CHARS_TEXT, None, None, "", "4.0"),
    film(6, " ", "2001-01-01", score="3.0"),
    film(None, "Keyless"),
    film(None, "Keyless", rating="x" * 11),
    film(250, "In Sync"),
    film(500, "Local", score="0.5"),
    film(500, "The Last Tide of Velmora", rating="ALL" + " " * 10),
    (None,) * 6,
]

_NULL_FILM_FIELDS = (None,) * 5

FILM_CHANGES = [
    (-3, at("01-05 00:00:00"), "U", *film(1, "Dunkirk", score="5.0")),
    (2, at("01-10 00:00:00"), "U", *film(1, "Dunkirk", price="5.00")),
    (2, at("01-10 00:00:00"), "U", *film(1, "Dunkirk", price="5.00")),
    (3, at("02-01 08:00:00"), "D", 1, *_NULL_FILM_FIELDS),
    (4, at("02-01 08:00:00"), "D", *film(1)),
    (5, at("02-03 08:00:00"), "I", *film(1, "Dunkirk", price="5.00")),
    (6, at("03-01 08:00:00"), "U", *film(2, price="7.00")),
    (7, at("01-20 08:00:00"), "U", *film(2, price="8.00")),
    (8, at("01-20 08:00:00"), "D", 405, *_NULL_FILM_FIELDS),
    (9, at("01-20 08:00:00"), "d", 3, *_NULL_FILM_FIELDS),
    (10, at("01-20 08:00:00"), "D", 6, *_NULL_FILM_FIELDS),
    (LARGE_KEY, at("01-21 08:00:00"), "I", *film(404, "Found")),
]

FILM_SCORES = [
    (score_id, user_id, film_id, score and Decimal(score), at(time))
    for score_id, user_id, film_id, score, time in [
        (1, 1, 1, "4.5", "01-01 10:00"),
        (1, 1, 1, "4.5", "01-01 10:00"),
        (2, 1, 1, "1.0", "01-01 09:00"),
        (3, 2, 1, "2.0", "01-28 10:00"),
        (4, 2, 1, "4.4", "01-28 10:00"),
        (5, 2, 1, "5.1", "01-29 10:00"),
        (6, None, 2, "3.0", "01-29 10:00"),
        (7, 404, 404, "5.0", "01-29 10:00"),
        (8, 3, None, "3.0", "03-09 02:30"),
        (9, 3, 3, None, "03-09 02:30"),
        (10, 3, 2, "4.0", "03-09 02:30"),
        (11, 4, 8, "3.0", "03-09 02:30"),
        (LARGE_KEY, 5, 8, "3.0", "03-09 02:30"),
    ]
]

DAILY_STATS = [
    (
        film_id,
        day and date.fromisoformat(day),
        "shop",
        status,
        sales and Decimal(sales),
        orders,
        1,
    )
    for film_id, day, status, sales, orders in [
        (1, "2025-01-10", "A", "20.00", 2),
        (1, "2025-01-10", "A", "20.00", 2),
        (1, "2025-01-11", "A", "-5.00", -1),
        (1, "2025-02-01", "A", "9999999999.99", 2**31 - 1),
        (1, "2025-02-01", "A", "9999999999.99", 2**31 - 1),
        (1, "2025-02-02", "a", "1.00", 1),
        (1, "2025-04-01", "A", None, 1),
        (2, "2025-03-05", None, "8.00", 1),
        (2, "2024-12-31", "P ", "8.00", None),
        (405, "2024-06-30", "I", "1.00", 1),
        (None, "2025-07-01", "P", "1.00", 1),
        (3, None, "", None, None),
    ]
] + [(None,) * 7]

ACTOR_CHANGES = [
    (101, at("02-01"), "I", LARGE_KEY + 1, "Also New At The Source"),
    (101, at("02-01"), "I", LARGE_KEY + 1, "Also New At The Source"),
    (102, at("02-02"), "U", 2, SPECIAL_CHARS_TEXT),
    (103, at("02-03"), "D", LARGE_KEY + 40, None),
]

FILM_ACTOR_CHANGES = [
    (104, at("02-04"), "D", 1, 1),
    (105, at("02-05"), "I", 1, 1),
    (106, at("02-06"), "I", LARGE_KEY + 1, 1),
]

TABLES = {
    "users": USERS,
    "films": FILMS,
    "film_category": FILM_CATEGORIES,
    "actors": ACTORS,
    "film_actors": [
        (film_id, actor_id)
        for film_id, actor_ids in ACTOR_IDS_BY_FILM.items()
        for actor_id in actor_ids
    ],
    "api_requests": API_REQUESTS,
    "dump_lines": [(index**3 - 5, line) for index, line in enumerate(DUMP_LINES)],
    "dest_films": [(index * 7, *row) for index, row in enumerate(DEST_FILMS)],
    "film_changes": FILM_CHANGES,
    "actor_changes": ACTOR_CHANGES,
    "film_actor_changes": FILM_ACTOR_CHANGES,
    "film_scores": FILM_SCORES,
    "daily_stats": DAILY_STATS,
}


def write_edge_case_catalogue(folder: Path) -> str:
    """Write every edge-case table with its rows in reverse order."""
    return write_catalogue(
        folder, **{name: rows[::-1] for name, rows in TABLES.items()}
    )


def write_catalogue(folder: Path, **tables) -> str:
    """Write the given rows as Parquet catalogue tables. Omitted tables are written empty."""
    for name, spec in SPECS.items():
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in tables.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)
