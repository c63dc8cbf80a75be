from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from castlake.sources import KeyCounter, scratch
from castlake.sources.keyed import KeyedTable
from castlake.sources.probe import UnreadableTableError, probe_tables, require_readable
from castlake.sources.warehouse import MissingTableError, Warehouse, counter_metadata
from tests.support import collect_sorted_rows, stopped_at


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    original_df = warehouse.read("numbers")
    warehouse.replace("numbers", original_df.selectExpr("id * 2 AS twice"))
    assert collect_sorted_rows(warehouse.read("numbers"), "twice") == [(0,), (2,), (4,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,), (2,)]
    assert len(warehouse.unused_folders("numbers")) == 1


def test_named_batch_append_is_idempotent_across_writers(spark, warehouse):
    warehouse.append("numbers", spark.range(2), "first", {"position": 2**62})
    other_writer = Warehouse(spark, warehouse.root)
    other_writer.append("numbers", spark.range(2), "first")
    other_writer.append("numbers", spark.range(2, 3), "second")
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,), (2,)]
    assert warehouse.version("numbers").notes == {"position": 2**62}
    assert warehouse.tables() == ["numbers"]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", spark.range(9).selectExpr("1 DIV (id - 8) AS id"))
    with stopped_at("numbers"):
        warehouse.append("numbers", spark.range(5))
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("numbers")) == [
        (0,)
    ]


def test_append_fails_when_concurrent_writer_commits_first(
    spark, warehouse, monkeypatch
):
    original_write = warehouse._write

    def write_after_concurrent_append(table, df):
        Warehouse(spark, warehouse.root).append(table, spark.range(1))
        return original_write(table, df)

    monkeypatch.setattr(warehouse, "_write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        warehouse.append("numbers", spark.range(5, 6))
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]


def test_schema_mismatch_and_missing_table_raise_errors(spark, warehouse):
    warehouse.create("numbers", spark.range(1).schema)
    with pytest.raises(ValueError, match="has columns"):
        warehouse.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(MissingTableError):
        warehouse.read("letters")


def test_registered_table_reflects_every_write(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's a folder")
    warehouse.create("numbers", spark.range(1).schema)
    view_name = warehouse.register("numbers")
    assert spark.table(view_name).isEmpty()
    warehouse.append("numbers", spark.range(1))
    warehouse.append("numbers", spark.range(1))
    assert collect_sorted_rows(spark.table(view_name)) == [(0,), (0,)]
    warehouse.replace("numbers", spark.range(7, 8))
    assert collect_sorted_rows(spark.table(view_name)) == [(7,)]


def test_compacted_batch_is_not_appended_again_until_table_is_replaced(
    spark, warehouse
):
    for batch_id in "abc":
        warehouse.append("numbers", spark.range(1), batch_id)
    warehouse.compact("numbers")
    Warehouse(spark, warehouse.root).append("numbers", spark.range(1), "c")
    assert warehouse.read("numbers").count() == 3
    warehouse.create("numbers", spark.range(1).schema)
    warehouse.append("numbers", spark.range(1), "c")
    assert warehouse.read("numbers").count() == 1


def test_key_counter_avoids_table_scan_unless_stale(spark, warehouse, monkeypatch):
    warehouse.replace(
        "numbers", spark.range(3), counter_metadata(KeyCounter("id", 5), appends=1)
    )
    with monkeypatch.context() as patch:
        patch.delattr(Warehouse, "read")
        assert warehouse.last_key("numbers", "id") == 5
    warehouse.append("numbers", spark.range(9, 10))
    assert warehouse.key_counters() == {"numbers": ("id", 9)}


def test_keyed_table_keeps_latest_row_per_key_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("castlake.sources.warehouse.MERGE_FAN_IN", 3)
    table = KeyedTable(warehouse, "values", ["id"])
    for step in range(5):
        updates_df = spark.range(step, step + 2).withColumn("step", F.lit(step))
        table.upsert(updates_df, f"batch-{step}", {"step": step})
    table.upsert(updates_df.withColumn("step", F.lit(-1)), "batch-4")
    assert collect_sorted_rows(table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert collect_sorted_rows(table.lookup(spark.range(4, 5))) == [(4, 4)]
    assert len(warehouse.version("values").batches) == 3
    assert warehouse.version("values").notes == {"step": 4}


def test_probe_tables_continues_after_failure(spark, warehouse, tmp_path):
    warehouse.replace_all({"full": spark.range(1), "damaged": spark.range(1)})
    warehouse.create("empty", spark.range(1).schema)
    # Simulate corrupt Parquet files.
    for parquet_file in (tmp_path / "warehouse" / "damaged").glob("*/*.parquet"):
        parquet_file.write_bytes(b"not parquet")
    probes = probe_tables(warehouse, ["missing", "damaged", "empty", "full"]).collect()
    assert [(*probe[:3], bool(probe.error_text)) for probe in probes] == [
        ("missing", False, None, True),
        ("damaged", False, None, True),
        ("empty", True, False, False),
        ("full", True, True, False),
    ]
    with pytest.raises(UnreadableTableError, match="missing"):
        require_readable(warehouse, ["full", "missing"])


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    retained_df = scratch.materialize(spark.range(2))
    with scratch.Scratch(spark) as scratch_space:
        assert scratch_space.materialize(spark.range(3)).count() == 3
        assert scratch_space.path.startswith(scratch.checkpoint_folder(spark))
    assert not Path(scratch_space.path.removeprefix("file:")).exists()
    assert retained_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_folder(spark)
