"""Tests for input reading, the warehouse, keyed tables and scratch storage."""

from pathlib import Path
from random import Random
from shutil import copytree
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paylake.session import SHUFFLE_PARTITIONS, run_concurrently, using_settings
from paylake.sources import buckets, files, scratch
from paylake.sources.inputs import SchemaMismatchError, read_input
from paylake.sources.keyed_table import KeyedTable
from paylake.sources.tables import Table
from paylake.sources.warehouse import Warehouse
from tests.compare import collect_by_key, collect_sorted_tuples, collect_tuples
from tests.rows import create_arrow_table, at, customer, create_df

PAIRS_TABLE = Table("bronze", "pairs")
PAIRS_SCHEMA = "key string, value bigint"


def test_read_input_rejects_missing_or_mistyped_columns(spark, tmp_path):
    table = create_arrow_table("bronze_customer", [customer()]).drop_columns(
        ["risk_score", "customer_id"]
    )
    table = table.append_column("customer_id", pa.array(["1"]))
    pq.write_table(table, tmp_path / "bronze_customer.parquet")
    expected_error = "customer_id is string, not bigint; risk_score is missing"
    with pytest.raises(SchemaMismatchError, match=expected_error):
        read_input(spark, str(tmp_path), "bronze_customer")


@pytest.mark.parametrize(
    ("dropped", "expected"), [([], None), (["load_timestamp"], at(days=1))]
)
def test_load_timestamp_defaults_only_when_column_is_missing(
    spark, tmp_path, dropped, expected
):
    table = create_arrow_table(
        "bronze_customer", [customer(load_timestamp=None)]
    ).drop_columns(dropped)
    pq.write_table(table, tmp_path / "bronze_customer.parquet")
    df = read_input(spark, str(tmp_path), "bronze_customer", load_time=at(days=1))
    assert collect_tuples(df, "load_timestamp") == [(expected,)]


def test_replace_append_and_reload(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a folder"))
    warehouse.replace(PAIRS_TABLE, create_df(spark, "other int", [(0,)]))
    warehouse.replace(PAIRS_TABLE, create_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    warehouse.append(PAIRS_TABLE, create_df(spark, "value int, key string", [(2, "b")]))
    warehouse.append(PAIRS_TABLE, warehouse.read(PAIRS_TABLE).where("value = 2"))
    assert collect_sorted_tuples(warehouse.read(PAIRS_TABLE)) == [
        ("a", 1),
        ("b", 2),
        ("b", 2),
    ]
    warehouse.reload(PAIRS_TABLE, create_df(spark, "value int, key string", [(3, "c")]))
    assert collect_tuples(warehouse.read(PAIRS_TABLE)) == [("c", 3)]
    assert warehouse.read(PAIRS_TABLE).dtypes == [
        ("key", "string"),
        ("value", "bigint"),
    ]


def test_warehouse_opened_under_another_name_sees_external_writes(spark, tmp_path):
    writer, reader = (
        Warehouse(spark, str(tmp_path), name) for name in ("writing", "reading")
    )
    writer.replace(
        PAIRS_TABLE,
        create_df(spark, PAIRS_SCHEMA, [("a", 1), (None, 2)]),
        partition_by="key",
    )
    assert collect_by_key(reader.read(PAIRS_TABLE), "key", "value") == {"a": 1, None: 2}
    assert not spark.catalog.databaseExists("reading_bronze")
    reader.publish_view(
        Table("bronze", "all_pairs"), "SELECT * FROM {pairs}", pairs=PAIRS_TABLE
    )
    assert spark.table("reading_bronze.all_pairs").count() == 2
    writer.replace(
        PAIRS_TABLE, create_df(spark, PAIRS_SCHEMA, [("b", 3)]), partition_by="key"
    )
    reader.forget_cached(PAIRS_TABLE)
    assert collect_by_key(spark.table("reading_bronze.pairs"), "key", "value") == {
        "b": 3
    }


def test_warehouse_name_cannot_be_reused_for_another_path(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "the first"), "taken").replace(
        PAIRS_TABLE, spark.range(1)
    )
    assert Warehouse(spark, str(tmp_path / "the first"), "taken").has(PAIRS_TABLE)
    with pytest.raises(ValueError, match="already belongs"):
        Warehouse(spark, str(tmp_path / "the second"), "taken")


def test_partially_written_table_raises_on_read_and_create(spark, tmp_path):
    (tmp_path / "bronze" / "pairs").mkdir(parents=True)
    pq.write_table(
        pa.table({"key": ["a"]}), tmp_path / "bronze" / "pairs" / "part-0.parquet"
    )
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).read(PAIRS_TABLE)
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).create_if_missing(
            PAIRS_TABLE, spark.range(0).schema
        )


@pytest.mark.parametrize("bucket_from", [0, 2**40], ids=["bucketed", "plain"])
def test_keyed_table_matches_dict_semantics_across_snapshots(
    spark, tmp_path, bucket_from
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], PAIRS_SCHEMA, snapshot_every=3)

    rng = Random(0)
    keys = [None, *"abcdefgh"]
    states = [{}]
    for version in range(8):
        changes = {
            key: rng.choice([None, version, -version]) for key in rng.sample(keys, 5)
        }
        with using_settings(spark, {buckets.THRESHOLD_SETTING: str(bucket_from)}):
            open_table().commit(
                version,
                create_df(spark, PAIRS_SCHEMA, changes.items()),
                F.isnull("value"),
            )
        states.append(
            {key: x for key, x in (states[-1] | changes).items() if x is not None}
        )
    table = open_table()
    lookup_keys_df = create_df(spark, "key string", [(None,), ("a",), ("a",), ("b",)])
    for version, state in enumerate(states):
        assert collect_by_key(table.read(before=version), "key", "value") == state
        actual = collect_by_key(
            table.find(lookup_keys_df, before=version), "key", "value"
        )
        assert actual == {key: state[key] for key in (None, "a", "b") if key in state}
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "v0000000006",
        "v0000000007",
    }


def test_keyed_table_restores_from_latest_snapshot_and_later_changes(spark, tmp_path):
    source_table = KeyedTable(
        spark, str(tmp_path / "whole"), ["id"], "id bigint", snapshot_every=2
    )
    for version in range(4):
        source_table.commit(version, spark.range(version, version + 1))
    for folder in ("snapshots/v0000000002", "changes/v0000000003"):
        copytree(tmp_path / "whole" / folder, tmp_path / "recent" / folder)
    restored_table = KeyedTable(
        spark, str(tmp_path / "recent"), ["id"], "id bigint", snapshot_every=2
    )
    assert restored_table.next_version == 4
    assert collect_sorted_tuples(restored_table.read()) == [(0,), (1,), (2,), (3,)]


def test_writer_retains_latest_two_snapshots_and_those_from_earlier_runs(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["id"], "id bigint", snapshot_every=1)

    for table, versions in ((open_table(), range(2)), (open_table(), range(2, 6))):
        for version in versions:
            table.commit(version, spark.range(version, version + 1))
    assert sorted(
        int(path.name[1:]) for path in (tmp_path / "snapshots").iterdir()
    ) == [1, 4, 5]
    assert [open_table().read(before).count() for before in (4, None)] == [4, 6]


def test_small_commit_does_not_trigger_snapshot_of_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint", snapshot_every=1)
    table.commit(0, spark.range(50_000))
    table.commit(1, spark.range(3))
    assert not (tmp_path / "snapshots").exists()


def test_patches_are_visible_in_sql_until_table_is_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), name="patched")

    def apply_patch(name, upserts, deletes):
        dfs = [
            create_df(spark, PAIRS_SCHEMA, records.items())
            for records in (upserts, deletes)
        ]
        warehouse.patch(PAIRS_TABLE, "key", name, *dfs)
        return collect_by_key(spark.table("patched_bronze.all_pairs"), "key", "value")

    warehouse.replace(
        PAIRS_TABLE, create_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 2), (None, 3)])
    )
    warehouse.publish_view(
        Table("bronze", "all_pairs"), "SELECT * FROM {pairs}", pairs=PAIRS_TABLE
    )
    assert apply_patch("one", {"a": 4, "c": 5}, {"b": 0}) == {"a": 4, "c": 5, None: 3}
    assert apply_patch("two", {"b": 6, "c": 5}, {None: 0, "a": 0}) == {"b": 6, "c": 5}
    assert apply_patch("one", {"a": 4, "c": 5}, {"b": 0}) == {"b": 6, "c": 5}
    changes_df = warehouse.changes(PAIRS_TABLE, "two").selectExpr(
        "key", "old.value old", "new.value new"
    )
    assert collect_by_key(changes_df, *changes_df.columns) == {
        "a": (4, None),
        "b": (None, 6),
        None: (3, None),
    }
    warehouse.replace(PAIRS_TABLE, create_df(spark, PAIRS_SCHEMA, [("z", 0)]))
    assert collect_tuples(spark.table("patched_bronze.all_pairs")) == [("z", 0)]


def test_workspace_deletes_spilled_tables_on_exit(spark):
    with scratch.workspace(spark) as spill:
        (file,) = spill(spark.range(0, 3, 1, 1)).inputFiles()
        assert files.exists(spark, file)
    assert not files.exists(spark, file)


def test_commits_are_idempotent_atomic_and_sequential(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], PAIRS_SCHEMA)
    table.commit(0, create_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    table.commit(0, create_df(spark, PAIRS_SCHEMA, [("a", 2)]))
    uncommitted_dir = tmp_path / "changes" / "v0000000001"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text(
        "Made up for the test: a file cut off by a crash."
    )
    assert collect_tuples(table.read()) == [("a", 1)]
    with pytest.raises(ValueError, match="expects version 1"):
        table.commit(2, table.read())
    table.commit(1, create_df(spark, PAIRS_SCHEMA, [("b", 3)]))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_bucketing_requires_minimum_table_and_bucket_size(spark, tmp_path):
    (tmp_path / "rows").write_bytes(bytes(1000))

    def get_bucket_spec(threshold, partitions):
        settings = {
            buckets.THRESHOLD_SETTING: str(threshold),
            SHUFFLE_PARTITIONS: str(partitions),
        }
        with using_settings(spark, settings):
            return buckets.BucketSpec.if_large(spark, "id", str(tmp_path))

    assert [
        get_bucket_spec(1000, 8),
        get_bucket_spec(1001, 8),
        get_bucket_spec(1000, 4096),
    ] == [("id", 8), None, None]


def test_spill_writes_to_shared_folder(spark):
    spilled_df = scratch.spill(spark.range(10))
    assert all(
        scratch.get_shared_folder(spark) in path for path in spilled_df.inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
