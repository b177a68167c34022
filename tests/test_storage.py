"""Tests for stored tables, landing folders, exports and databases."""

import json
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.support import NAN, hourly, table, to_sorted_tuples
from wattloom.schema import TABLE_SCHEMAS
from wattloom.session import get_shared_dir
from wattloom.sources import stored as stored_tables
from wattloom.sources.database import Database, DatabaseTable, get_configured_database
from wattloom.sources.exports import read_csv, replace_catalog_table, write_csv
from wattloom.sources.files import Folder
from wattloom.sources.inputs import create_local_dataframe
from wattloom.sources.landing import LandingFolder
from wattloom.sources.stored import StoredTable


def test_cluster_requires_shared_dir_and_database_url():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="database.url"):
        get_configured_database(cluster_session, or_in_memory=True)


def test_replace_overwrites_data_and_schema_but_preserves_snapshots(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "odd [name]"))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(3), source="first")
    snapshot_df = stored_table.read()
    stored_table.replace(spark.range(1).selectExpr("'x' AS text"))
    assert (to_sorted_tuples(stored_table.read()), stored_table.notes()) == (
        [("x",)],
        {},
    )
    assert snapshot_df.count() == 3
    assert len(stored_table.unused_folders()) == 1


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for load_id in ("a", "a", "b", None):
        assert stored_table.append(spark.range(2), load_id).count() == 2
    assert stored_table.read().count() == 6
    with pytest.raises(ValueError, match="differ in the columns"):
        stored_table.append(spark.range(2).selectExpr("int(id) AS id"))


def test_failed_write_preserves_previous_state(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), part_by="id % 2")
    stored_table.replace(
        spark.range(4).selectExpr("id", "'old' AS state"), progress="1"
    )
    failing_df = spark.range(4).selectExpr(
        "id", "if(id = 3, raise_error('stop'), 'new') AS state"
    )
    with pytest.raises(PySparkException, match="stop"):
        stored_table.upsert(failing_df, ["id"], progress="2")
    assert to_sorted_tuples(stored_table.read(), "state") == [("old",)] * 4
    assert stored_table.notes() == {"progress": "1"}


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), part_by="id div 10")
    stored_table.upsert(spark.range(30).selectExpr("id", "'old' AS state"), ["id"])
    initial_files = set(stored_table.read().inputFiles())
    stored_table.upsert(spark.range(25, 32).selectExpr("id", "'new' AS state"), ["id"])
    assert to_sorted_tuples(stored_table.read()) == [
        (n, "new" if n >= 25 else "old") for n in range(32)
    ]
    retained_files = initial_files & set(stored_table.read().inputFiles())
    assert retained_files == {file for file in initial_files if "part_no=2" not in file}


def test_small_upserts_write_deltas_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "MAX_DELTAS", 2)
    stored_table = StoredTable(spark, str(tmp_path), part_by="coalesce(id, 0) div 100")
    stored_table.upsert(spark.range(24).selectExpr("id", "0 AS step"), ["id"])
    initial_files, expected = set(stored_table.read().inputFiles()), [
        (n, 0) for n in range(24)
    ]
    changes = [([5], []), ([None], [5]), ([5, 5], []), ([None], []), ([7], [8])]
    for step, (upsert_ids, delete_ids) in enumerate(changes, start=1):
        upserts_df, deletes_df = (
            create_local_dataframe(
                spark, [{"id": n, "step": step} for n in ids], "id bigint, step int"
            )
            for ids in (upsert_ids, delete_ids)
        )
        stored_table.upsert(upserts_df, ["id"], deletes_df)
        expected = [row for row in expected if row[0] not in upsert_ids + delete_ids]
        expected += [(n, step) for n in upsert_ids]
        assert Counter(to_sorted_tuples(stored_table.read())) == Counter(expected)
        files = set(stored_table.read().inputFiles())
        n_written = spark.read.parquet(*files - initial_files).count()
        assert (n_written, initial_files <= files) == (
            [1, 3, 5, 6, 25][step - 1],
            step < 5,
        )
        assert len({file.split("/")[-3] for file in files}) <= 3


def test_commit_lists_bounded_number_of_loads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "LOADS_PER_PAGE", 2)
    stored_table = StoredTable(spark, str(tmp_path))
    for load_number in (0, 1, 2, 1, 3, 4):
        stored_table.append(
            spark.range(load_number, load_number + 1, numPartitions=1), str(load_number)
        )
    stored_table.expire_own_writes(0)
    assert to_sorted_tuples(StoredTable(spark, str(tmp_path)).read()) == [
        (n,) for n in range(5)
    ]
    commits = [
        json.loads(file.read_text()) for file in (tmp_path / "_commits").glob("*.json")
    ]
    assert max(len(commit["parts"]) for commit in commits) == 2


def test_retention_removes_only_expired_folders_from_same_writer(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    (other_writer_dir,) = (tmp_path / "data").iterdir()
    stored_table = StoredTable(spark, str(tmp_path))
    for n_rows in (2, 3):
        stored_table.replace(spark.range(n_rows))
    stored_table.expire_own_writes(3600)
    assert len(stored_table.unused_folders()) == 2
    stored_table.expire_own_writes(0)
    assert (
        stored_table.unused_folders() == [str(other_writer_dir)]
        and stored_table.read().count() == 3
    )


def test_upsert_rejects_mismatched_partitioning(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(ValueError, match="kept in parts"):
        StoredTable(spark, str(tmp_path), part_by="id % 2").upsert(
            spark.range(3), ["id"]
        )


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "ñ")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "ñ"


def test_json_lines_write_preserves_precision_and_overwrites_only_its_dataset(
    spark, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path))
    timestamp = datetime(2023, 9, 3, 0, 30, 1, 123_456)
    high_precision_row = hourly(
        2**53 + 1, "a", [0.1 + 0.2, NAN, 1e-300], fetched_at=timestamp
    )
    landing.write_rows(
        table(spark, "hourly_readings", [hourly(1, "a", []), hourly(2, "b/c", [])])
    )
    landing.write_rows(table(spark, "hourly_readings", [high_precision_row]))

    actual_df = landing.read_rows(TABLE_SCHEMAS["hourly_readings"])
    expected = [high_precision_row | {"values_hour02": None}, hourly(2, "b/c", [])]
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        table(spark, "hourly_readings", expected)
    )
    (file,) = (tmp_path / "file=a.json").glob("part-*")
    assert list(json.loads(file.read_text())) == actual_df.columns


def test_csv_export_is_idempotent(spark, tmp_path):
    schema = "day date, x double"
    path = str(tmp_path / "export")
    rows = [{"day": date(1969, 1, 2), "x": x} for x in (0.1 + 0.2, NAN, None)]
    for _ in range(2):
        write_csv(create_local_dataframe(spark, rows, schema).repartition(3), path)
    assert to_sorted_tuples(read_csv(spark, path, schema), "x") == [
        (0.1 + 0.2,),
        (None,),
        (None,),
    ]
    assert all(
        file.read_text().startswith("day,x\n") for file in Path(path).glob("*.csv")
    )


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_replace_catalog_table_overwrites_data_and_schema(spark):
    replace_catalog_table(spark.range(3), "published")
    replace_catalog_table(spark.range(1).selectExpr("'x' AS text"), "published")
    assert to_sorted_tuples(spark.sql("SELECT * FROM published")) == [("x",)]


def test_replace_database_table_overwrites_data_and_schema(spark):
    database = get_configured_database(spark, or_in_memory=True)
    database.replace_table(spark.range(5).selectExpr("'x' AS other"), "Prices")
    prices_df = spark.range(50).selectExpr(
        "id", "if(id = 0, double('nan'), id / 7) AS price"
    )
    database.replace_table(prices_df, "Prices")
    loaded_df = database.query(
        spark, 'SELECT * FROM "Prices" WHERE "id" < 40', split_by="id"
    )
    assert loaded_df.rdd.getNumPartitions() == database.connections
    assert to_sorted_tuples(loaded_df) == [(n, n / 7 or None) for n in range(40)]


def test_rows_duplicated_in_staging_are_published_once(spark, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def duplicate_on_first_write(writer, url, staging_table, **options):
        original_jdbc(writer, url, staging_table, **options)
        if not staging_tables:
            original_jdbc(spark.range(2).write, url, staging_table, mode="append")
        staging_tables.append(staging_table)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_on_first_write)
    database = get_configured_database(spark, or_in_memory=True)
    database.replace_table(spark.range(3), "ids")
    assert len(staging_tables) == 2
    assert to_sorted_tuples(database.query(spark, 'SELECT * FROM "ids"')) == [
        (0,),
        (1,),
        (2,),
    ]


def test_database_append_is_atomic_and_idempotent(spark):
    database = get_configured_database(spark, or_in_memory=True)
    log_table = DatabaseTable(database, "Log")
    # This timestamp falls in a DST gap in the session time zone.
    timestamp = datetime(2023, 9, 3, 0, 30, 1, 123_456)
    rows = [{"id": 1, "x": x, "at": timestamp} for x in (0.1 + 0.2, NAN, float("-inf"))]
    df = create_local_dataframe(
        spark, rows, "id bigint, x double, at timestamp_ntz, run string"
    )
    for load_id in ("a", "a", None):
        log_table.append(df, load_id)
    with database._transaction(spark) as connection:
        connection.createStatement().execute('ALTER TABLE "Log" ADD CHECK ("id" < 9)')
    with pytest.raises(Py4JJavaError, match="check constraint"):
        log_table.append(df.union(df.selectExpr("9L", "x", "at", "run")), "b")
    log_table.append(df, "b")
    expected = [(1, 0.1 + 0.2, timestamp, None)] * 3 + [(1, None, timestamp, None)] * 6
    assert to_sorted_tuples(database.read_table(spark, "Log")) == expected


def test_database_repr_omits_credentials():
    # Dummy password for testing.
    assert "hush" not in repr(
        Database("jdbc:x://h?password=hush", {"password": "hush"})
    )
