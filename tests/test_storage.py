"""Test atomic writes to warehouse tables and directory isolation for scratch tables."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from larder.errors import ConcurrentWriteError, InputError
from larder.storage import files, scratch
from larder.storage.warehouse import Warehouse
from tests.support import to_multiset, frame, stopped_after


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, "id string, amount int", records)


@pytest.fixture
def table(warehouse, rows):
    stock_table = warehouse.table("stock")
    stock_table.replace(rows(("a", 1), ("a", 1), ("b", 2), (None, 3)))
    return stock_table


@pytest.fixture
def assert_holds(spark, warehouse, table):
    """Return a function that checks the table's rows through both read() and the Spark catalog."""

    def assert_rows(*expected):
        assert to_multiset(table.read()) == to_multiset(expected)
        assert to_multiset(spark.table(f"{warehouse.database}.stock")) == to_multiset(
            expected
        )

    return assert_rows


def test_replace_overwrites_rows_and_schema_when_reading_from_same_table(
    table, assert_holds
):
    table.replace(table.read().agg(F.sum("amount").alias("total")))
    assert_holds((7,))


def test_append_preserves_duplicates(table, rows, assert_holds):
    assert to_multiset(table.append(rows(("b", 2)))) == to_multiset([("b", 2)])
    assert_holds(("a", 1), ("a", 1), ("b", 2), ("b", 2), (None, 3))


def test_upsert_replaces_only_earlier_rows_with_matching_keys(
    table, rows, assert_holds
):
    table.append(rows(("a", 4)))
    table.upsert(rows(("a", 5), (None, 6), ("c", 7)), ["id"])
    table.append(rows(("a", 8)))
    assert_holds(("a", 5), ("a", 8), ("b", 2), (None, 6), ("c", 7))


def test_replace_keys_allows_zero_or_multiple_rows_per_key(table, rows, assert_holds):
    table.replace_keys(rows(("a", 0), ("b", 0)).select("id"), rows(("b", 4), ("b", 4)))
    table.upsert(rows(("c", 5)), ["id"])
    assert_holds(("b", 4), ("b", 4), (None, 3), ("c", 5))


def test_upsert_rejects_different_key_columns(table, rows):
    table.upsert(rows(("a", 5)), ["id"])
    with pytest.raises(InputError, match="compact it"):
        table.upsert(rows(("a", 5)), ["amount"])


def test_read_returns_snapshot_unaffected_by_later_writes(table, rows):
    snapshot_df = table.read()
    table.replace(rows())
    assert (snapshot_df.count(), table.read().count()) == (4, 0)


def test_failed_or_interrupted_write_leaves_table_unchanged(table, rows, assert_holds):
    failing_df = table.read().withColumn(
        "amount", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    with stopped_after(0):
        table.replace_keys(table.read().select("id"), rows(("z", 9)))
    assert_holds(("a", 1), ("a", 1), ("b", 2), (None, 3))


def test_auto_compaction_retires_directories_without_deleting_them(
    table, rows, assert_holds
):
    with mock.patch("larder.storage.table.COMPACT_AFTER", 2):
        table.upsert(rows(("a", 5)), ["id"])
        assert table.retired_folders() == []
        table.upsert(rows(("b", 6)), ["id"])
    assert_holds(("a", 5), ("b", 6), (None, 3))
    retired_dirs = {Path(urlparse(folder).path) for folder in table.retired_folders()}
    assert len(retired_dirs) == 3 and all(folder.is_dir() for folder in retired_dirs)
    assert not retired_dirs & {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }


def test_small_loads_are_compacted_without_rewriting_large_base(spark, warehouse, rows):
    table = warehouse.table("stock")
    base_df = table.replace(
        spark.range(100_000).selectExpr("md5(string(id)) AS id", "0 AS amount")
    )
    with mock.patch("larder.storage.table.COMPACT_AFTER", 3):
        for amount in range(1, 8):
            table.append(rows(("a", amount)))
            if amount == 3:
                table.upsert(rows(("a", 99)), ["id"])
            assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert {*base_df.inputFiles()} < {*table.read().inputFiles()}
    assert to_multiset(table.read().where("amount > 0")) == to_multiset(
        ("a", n) for n in (99, 4, 5, 6, 7)
    )


def test_replace_archives_managed_table_and_creates_external_table(
    spark, warehouse, rows
):
    table_name = f"{warehouse.database}.stock"
    rows(("a", 1), ("b", 2)).write.saveAsTable(table_name)
    with pytest.raises(Exception, match="disk full"):
        warehouse.table("stock").replace(
            spark.range(1).select(F.raise_error("disk full") > 1)
        )
    assert (
        to_multiset(spark.table(table_name))
        == to_multiset(warehouse.read("stock"))
        == to_multiset([("a", 1), ("b", 2)])
    )

    warehouse.table("stock").replace(
        warehouse.read("stock").agg(F.sum("amount").alias("total"))
    )
    assert (
        to_multiset(spark.table(table_name))
        == to_multiset(warehouse.read("stock"))
        == to_multiset([(3,)])
    )
    new_table, archived_table = sorted(spark.catalog.listTables(warehouse.database))
    assert new_table.tableType == "EXTERNAL"
    assert spark.table(f"{warehouse.database}.{archived_table.name}").count() == 2


def test_commit_metadata_identifies_completed_writes(warehouse, table, rows):
    first_writer, second_writer = (
        warehouse.with_notes({"batch": batch_id}).table("stock") for batch_id in (1, 2)
    )
    first_writer.append(rows(("c", 4)))
    table.compact()
    assert first_writer.already_written() and not second_writer.already_written()


def test_commit_log_returns_latest_record(spark, tmp_path):
    commit_log = files.Journal(spark, str(tmp_path / "records"))
    assert commit_log.latest() is None
    for version in range(1, 20):
        commit_log.add({"number": version})
        assert commit_log.latest() == {"number": version}


def test_commit_log_rejects_conflicting_write(spark, tmp_path):
    commit_log = files.Journal(spark, str(tmp_path))
    commit_log.add({"number": 1, "writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        commit_log.add({"number": 1, "writer": "second"})
    assert commit_log.latest() == {"number": 1, "writer": "first"}


def test_warehouse_reads_table_created_directly_in_catalog(warehouse, rows):
    rows(*[("a", amount) for amount in range(8)]).write.saveAsTable(
        f"{warehouse.database}.upload"
    )
    assert warehouse.read("upload").count() == 8
    assert warehouse.preview("upload").count() == 5
    with pytest.raises(InputError):
        warehouse.read("absent")


def test_reopened_warehouse_resolves_unqualified_table_names(spark, warehouse, table):
    session = spark.newSession()
    Warehouse.open(session, f"{warehouse.database}_again", warehouse.location).use()
    assert session.sql("SELECT sum(amount) FROM stock").first()[0] == 7


@pytest.mark.parametrize("name", ["", "../up", "a.b", "a`b"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(InputError, match="not a plain"):
        warehouse.table(name)


def test_scratch_deletes_intermediate_data_and_keeps_materialized_results(spark, rows):
    with scratch.Scratch(spark, "test") as scratch_space:
        intermediate_df = scratch_space.write(rows(("a", 1)))
        result_df = scratch.materialize(intermediate_df)
    shared_dir = Path(urlparse(scratch.get_shared_folder(spark)).path)
    assert shared_dir in Path(urlparse(result_df.inputFiles()[0]).path).parents
    assert not Path(urlparse(intermediate_df.inputFiles()[0]).path).exists()
    assert to_multiset(result_df) == to_multiset([("a", 1)])


def test_cluster_requires_configured_shared_directory():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = "hdfs://shared/"
    assert scratch.get_shared_folder(cluster_session) == "hdfs://shared"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
