"""Tests for schema validation, output tables and scratch directories."""

from pathlib import Path
from random import Random
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr

from tapewise.schemas import CUSTOMERS_SCHEMA, LONG, struct
from tapewise.sources.folders import Folder
from tapewise.sources.outputs import (
    AppendTable,
    HistoryTable,
    UpsertTable,
    hashed_load_name,
)
from tapewise.sources.scratch import CHECKPOINT_DIR, create_scratch_dir, scratch_scope
from tapewise.sources.tables import SchemaMismatchError, conform_to_schema
from tests.compare import assert_same_rows
from tests.tables import create_df

PAIRS_SCHEMA = struct(seq=LONG, value=LONG)


def test_conform_to_schema_selects_columns_by_name_and_widens_types(spark):
    df = conform_to_schema(
        spark.sql("SELECT 'x' AS name, true AS extra, 7 AS id"), CUSTOMERS_SCHEMA
    )
    assert df.dtypes == [("id", "bigint"), ("name", "string")]


def test_schema_error_lists_all_mismatched_columns(spark):
    with pytest.raises(
        SchemaMismatchError,
        match="id should be bigint but is string; name should be string but is missing",
    ):
        conform_to_schema(spark.sql("SELECT '7' AS id"), CUSTOMERS_SCHEMA)


def test_append_is_idempotent_and_writes_plain_parquet(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    for load_id, rows in [("a", [(1, 1), (1, 1)]), ("b", []), ("a", [(9, 9)])]:
        table.append(create_df(spark, PAIRS_SCHEMA, rows), load_id)
    assert_same_rows(table.read(), [(1, 1), (1, 1)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(1, 1, "a"), (1, 1, "a")])


def test_failed_append_exposes_no_rows_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    df = spark.range(0, 40, 1, 4).toDF("seq")
    with pytest.raises(Exception, match="broken row"):
        table.append(
            df.withColumn(
                "value", expr("IF(seq = 39, raise_error('broken row'), seq)")
            ),
            0,
        )
    assert table.read().isEmpty()
    assert table.append(df.withColumn("value", col("seq")), 0).count() == 40


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    df = spark.range(0, 40, 1, 2).selectExpr("id AS seq", "id AS value")
    assert_same_rows(
        AppendTable(spark, str(tmp_path), PAIRS_SCHEMA).append(
            df.mapInArrow(fail_first_attempt, PAIRS_SCHEMA), 0
        ),
        df,
    )


@pytest.mark.parametrize("name", ["../other", "a/b", "", "_hidden", "*"])
def test_unsafe_load_names_are_rejected_unless_hashed(spark, tmp_path, name):
    table = AppendTable(spark, str(tmp_path), PAIRS_SCHEMA)
    with pytest.raises(ValueError, match="a load is named"):
        table.has(name)
    assert not table.has(hashed_load_name(name))


def test_history_table_reads_from_compacted_loads(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), PAIRS_SCHEMA, loads_per_pack=3)
    table.append(create_df(spark, PAIRS_SCHEMA, [(-1, 0)]), "first")
    for load_id in [*range(13), 8]:
        table.append(create_df(spark, PAIRS_SCHEMA, [(load_id, 0)]), load_id)
    all_rows = [(seq, 0) for seq in range(-1, 13)]
    assert_same_rows(table.read(), all_rows)
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("load"), all_rows)
    assert_same_rows(table.read(range(2, 7)), all_rows[3:8])
    partition_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert partition_dirs == {"load=first", "load=0-9", "load=9-12", "load=12"}


def test_all_upsert_table_versions_remain_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["seq"])
    rng = Random(0)
    snapshots = [{}]
    for version in range(10):
        changes = dict.fromkeys(rng.sample(range(12), rng.randrange(5)), version)
        table.upsert(
            create_df(spark, PAIRS_SCHEMA, changes.items()), table.next_version()
        )
        snapshots.append(snapshots[-1] | changes)
    table.upsert(create_df(spark, PAIRS_SCHEMA, [(0, -1)]), 9)
    for version, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=version), snapshot.items())
    assert_same_rows(
        table.read(where=col("seq") > 5),
        [row for row in snapshots[-1].items() if row[0] > 5],
    )


def test_upsert_rejects_version_gaps(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks version 0"):
        UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, ["seq"]).upsert(
            create_df(spark, PAIRS_SCHEMA, []), 1
        )


def test_folder_identity_is_stable_and_unique(spark, tmp_path):
    first_id, same_folder_id, other_id = (
        Folder(spark, f"{tmp_path}/{name}").identity() for name in ("a", "./a/", "b")
    )
    assert first_id == same_folder_id != other_id


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    unscoped_dir = Path(create_scratch_dir(spark, "lasting"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_dir(spark, "passing"))
        assert scoped_dir.is_dir()
    assert (
        scoped_dir.parent == unscoped_dir.parent == Path(spark.conf.get(CHECKPOINT_DIR))
    )
    assert unscoped_dir.is_dir()
    assert not scoped_dir.exists()


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        create_scratch_dir(mock_spark, "step")
