import json

import pytest

from castlake.cli import main
from castlake.sources.warehouse import Warehouse
from tests.odd_catalogue import FILMS, write_catalogue
from tests.support import film, collect_sorted_rows


def test_builds_and_validates_mart_end_to_end(spark, odd_folder, tmp_path, capsys):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--namespace",
        "cli_test",
    ]
    run_args = ["run", "--source", odd_folder, *warehouse_args]
    requests_path = f"{odd_folder}/api_requests.parquet"
    for command in (
        run_args,
        ["ingest", "--requests", requests_path, *warehouse_args],
        run_args,
    ):
        assert main(command, spark) == 0
    assert spark.table("cli_test.film_ratings").count() == len(FILMS) + 5

    assert main(["test", *warehouse_args], spark) == 1
    assert main(["show", "specific_movie", *warehouse_args], spark) == 0
    stdout = capsys.readouterr().out
    assert "relationships" in stdout and "Dunkirk" in stdout


def test_clean_data_passes_extended_mart_tests(spark, tmp_path):
    source = write_catalogue(
        tmp_path, films=[film(1)], actors=[(1, "Ada")], film_actors=[(1, 1)]
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["run", "--source", source, *warehouse_args], spark)
    assert main(["test", "--extended", *warehouse_args], spark) == 0


def test_streams_json_lines_into_seeded_catalogue(spark, odd_folder, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    requests_dir = tmp_path / "inbox"
    requests_dir.mkdir()
    request = {"seq": 1, "entity": "actor", "payload": '{"actor_name": "Newcomer"}'}
    (requests_dir / "first.json").write_text(json.dumps(request))
    main(["seed", "--source", odd_folder, *warehouse_args], spark)
    main(
        [
            "stream",
            "--requests",
            str(requests_dir),
            "--format",
            "json",
            *warehouse_args,
        ],
        spark,
    )
    actors_df = Warehouse(spark, tmp_path / "warehouse").read("actors")
    assert collect_sorted_rows(actors_df)[-1] == (actors_df.count(), "Newcomer")


def test_dump_and_restore(spark, odd_folder, tmp_path):
    backup_args = ["--backup", str(tmp_path / "backup")]
    main(["dump", "--source", odd_folder, *backup_args], spark)
    main(["restore", *backup_args, "--warehouse", str(tmp_path / "restored")], spark)
    assert Warehouse(spark, tmp_path / "restored").read("films").count() == len(FILMS)


def test_runs_named_query_and_rejects_unknown_name(spark, odd_folder, tmp_path):
    output_path = str(tmp_path / "counts")
    main(
        ["query", "actor_count", "--tables", odd_folder, "--output", output_path], spark
    )
    assert spark.read.parquet(output_path).count() == len(FILMS)
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--tables", odd_folder], spark)
