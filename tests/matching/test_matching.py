"""Actor deduplication and entity resolution tests. All people are fictional."""

import random
import string
from collections import defaultdict

import pytest

from castlake.matching import duplicates, identities, queries
from castlake.sources.parquet import read_tables
from tests.odd_catalogue import ACTORS, LARGE_KEY
from tests.support import get_test_data_path, duck, film, collect_sorted_rows, table


def test_merge_duplicate_actors_is_idempotent(spark, warehouse, odd_folder):
    actors_df, links_df = read_tables(spark, odd_folder, "actors", "film_actors")
    duplicates.merge_duplicate_actors(actors_df, links_df, warehouse)
    remapped_df = warehouse.read(duplicates.ACTOR_KEY_MAP).filter(
        "actor_id != survivor_id"
    )
    assert collect_sorted_rows(remapped_df) == [(2, 1), (LARGE_KEY, 1)]
    survivors_df = warehouse.read(duplicates.MERGED_ACTORS)
    assert survivors_df.count() == len(ACTORS) - 2

    merged_links_df = warehouse.read(duplicates.MERGED_LINKS).select(
        "film_id", "actor_id"
    )
    duplicates.merge_duplicate_actors(survivors_df, merged_links_df, warehouse)
    rerun_links = collect_sorted_rows(warehouse.read(duplicates.MERGED_LINKS))
    assert rerun_links == [
        (*link, 1, 0) for link in collect_sorted_rows(merged_links_df)
    ]


@pytest.mark.parametrize("unrelated", [0, 60_000, 600_000])
def test_matches_injected_duplicates_but_not_namesakes(spark, unrelated):
    rng = random.Random(9)

    def make_name():
        return "".join(rng.choices(string.ascii_lowercase, k=7)).title()

    num_groups, group_size = 40, 12
    names = {
        actor_id: f"{make_name()} {make_name()}"
        for actor_id in range(num_groups * group_size)
    }
    films = []
    links = []
    duplicate_pairs = []
    namesake_pairs = []
    for group_id in range(num_groups):
        members = range(group_id * group_size, (group_id + 1) * group_size)
        original_id, duplicate_id = members[0], 1000 + group_id
        first, last = names[original_id].split()
        name_variants = [
            f"{first} {last}".upper(),
            f"{last}, {first}",
            f"{first} {last}e",
        ]
        names[duplicate_id] = name_variants[group_id % 3]
        duplicate_pairs.append((original_id, duplicate_id))
        if group_id % 2:
            names[members[1]] = names[members[1] - group_size]
            namesake_pairs.append((members[1] - group_size, members[1]))
        for _ in range(25):
            film_id = len(films)
            films.append(
                film(film_id, day=f"{1930 + 2 * group_id + rng.randrange(9)}-01-01")
            )
            for actor_id in rng.sample(members, 5):
                is_miscredited = actor_id == original_id and rng.random() < 0.5
                links.append((film_id, duplicate_id if is_miscredited else actor_id))
    # A film that credits every actor must not make unrelated actors look similar.
    links += [(len(films), actor_id) for actor_id in names]
    names[2000], names[2001], names[2002] = "Jo", "Joe", names[0]
    unrelated_links_df = spark.range(unrelated).selectExpr(
        "10000 + id DIV 6", "10000 + id % 7001"
    )

    resolved_df = identities.resolve_actor_identities(
        table(spark, "films", films),
        table(spark, "film_actors", links).union(unrelated_links_df),
        table(spark, "actors", names.items()),
    )
    rows_by_id = {row.actor_id: row for row in resolved_df.collect()}
    assert set(rows_by_id) == set(names)
    assert (
        sum(
            rows_by_id[duplicate_id].person_id == original_id
            for original_id, duplicate_id in duplicate_pairs
        )
        >= 36
    )
    for id_a, id_b in namesake_pairs:
        assert (rows_by_id[id_a].verdict, rows_by_id[id_a].closest_actor_id) == (
            "namesake",
            id_b,
        )
    for uncredited_id in (2000, 2001, 2002):
        assert rows_by_id.pop(uncredited_id)[2:] == (
            uncredited_id,
            "undecided",
            None,
            None,
        )
    injected_ids = {
        actor_id for pair in duplicate_pairs + namesake_pairs for actor_id in pair
    }
    assert all(
        row.verdict == "unique"
        for actor_id, row in rows_by_id.items()
        if actor_id not in injected_ids
    )


def test_matches_common_name_duplicates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(identities, "_BLOCK_ACTORS", 10)
    films, links = [], []
    for film_id in range(30 * 16):
        group_id = film_id // 16
        films.append(film(film_id))
        links += [
            (film_id, group_id + 30 * (film_id % 2)),
            *((film_id, 100 + 3 * group_id + n) for n in range(3)),
        ]
    actors_df = table(
        spark, "actors", [(actor_id, "Common Name") for actor_id in range(60)]
    )
    tables = table(spark, "films", films), table(spark, "film_actors", links), actors_df
    resolved_df = identities.resolve_actor_identities(*tables)
    expected = [
        (actor_id, actor_id % 30, (actor_id + 30) % 60) for actor_id in range(60)
    ]
    assert (
        collect_sorted_rows(resolved_df, "actor_id", "person_id", "closest_actor_id")
        == expected
    )


def test_career_based_verdicts_agree_with_manual_reviews(spark):
    folder = get_test_data_path("sf0.1")
    decided_df = queries.resolve_actor_identities(spark, folder).filter(
        "verdict != 'undecided'"
    )
    rows_by_id = {row.actor_id: row for row in decided_df.collect()}
    reviews = duck(folder).execute(
        "SELECT actor_id_a, actor_id_b, same_person FROM actor_reviews"
    )
    agreements = [
        (rows_by_id[id_a].person_id == rows_by_id[id_b].person_id) == same_person
        for id_a, id_b, same_person in reviews.fetchall()
        if same_person is not None and id_a in rows_by_id and id_b in rows_by_id
    ]
    assert len(agreements) > 400 and sum(agreements) / len(agreements) > 0.9


def test_edge_case_identities_are_consistent(spark, odd_folder):
    rows = queries.resolve_actor_identities(spark, odd_folder).collect()
    assert sorted(row[:2] for row in rows) == ACTORS
    actor_ids_by_person = defaultdict(list)
    for row in rows:
        actor_ids_by_person[row.person_id].append(row.actor_id)
    for row in rows:
        assert row.person_id == min(actor_ids_by_person[row.person_id])
        assert (row.verdict == "duplicate") == (
            len(actor_ids_by_person[row.person_id]) > 1
        )
        assert row.actor_name.strip() or row.verdict == "unique"
