from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fundsieve.concurrency import run_in_parallel
from fundsieve.sources.files import Folder
from fundsieve.sources.scratch import (
    CHECKPOINT_SETTING,
    iterate,
    materialize,
    scratch_folder,
    short_lived_scratch,
)
from fundsieve.sources.warehouse import Label, Warehouse
from tests.helpers import to_multiset


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id"
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="lost"):
            write("t", failing_df)
    assert Warehouse(spark, warehouse.root)["t"].count() == 3


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    before_df = warehouse.replace("t", spark.range(2))
    after_df = warehouse.replace("t", before_df.selectExpr("id + 10 AS id"))
    assert (to_multiset(before_df), to_multiset(after_df)) == (
        Counter([(0,), (1,)]),
        Counter([(10,), (11,)]),
    )


def test_append_with_write_id_is_idempotent_after_later_writes(spark, warehouse):
    for write_id in (
        Label("a", 1),
        Label("b", 1),
        Label("a", 1000),
        Label("a", 1),
        Label("b", 1),
        None,
        None,
    ):
        warehouse.append("t", spark.range(1), write_id)
    assert warehouse["t"].count() == 5


def test_dropping_partition_does_not_rewrite_other_partitions(spark, warehouse):
    df = spark.createDataFrame([(1, "kept"), (2, "old")], "k int, v string")
    before_df = warehouse.replace("t", df, partition_by="k")
    warehouse.append_partitioned(
        "t", warehouse.get("t", ["2"]).selectExpr("k", "'new' AS v"), "k", drop=["2"]
    )

    assert to_multiset(warehouse["t"]) == Counter([(1, "kept"), (2, "new")])
    assert len(set(before_df.inputFiles()) & set(warehouse["t"].inputFiles())) == 1


def test_folder_count_stays_bounded_across_micro_batches(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), grace=timedelta(0))
    writers = {
        "appended": warehouse.append,
        "replaced": warehouse.replace,
        "revised": partial(warehouse.revise, key=["k"]),
        "filed": partial(warehouse.append_partitioned, partition_by="k"),
    }

    def write_micro_batches(table: str) -> list[int]:
        for batch_id in range(50):
            writers[table](
                table,
                spark.range(batch_id, batch_id + 1, numPartitions=1).selectExpr(
                    "id", "id % 2 AS k"
                ),
            )
        return sorted(row.id for row in warehouse[table].collect())

    assert run_in_parallel(spark, write_micro_batches, writers) == [
        list(range(50)),
        [49],
        [48, 49],
        list(range(50)),
    ]
    assert [
        len(list((tmp_path / "gold" / table / "data").iterdir())) for table in writers
    ] == [8, 1, 8, 8]
    assert len(list(tmp_path.glob("gold/*/commits/*.json"))) == len(writers)


def test_unused_folders_from_other_runs_are_listed_but_not_deleted(
    spark, warehouse, tmp_path
):
    source_dir = str(tmp_path / "source")
    warehouse["raw_rule"].write.parquet(source_dir)
    warehouse.adopt("raw_rule", source_dir)
    warehouse.replace("t", spark.range(1))
    (previous_dir,) = warehouse.version("t").folders

    reopened_warehouse = Warehouse(spark, warehouse.root, grace=timedelta(0))
    for table in ("raw_rule", "t", "t"):
        reopened_warehouse.replace(table, reopened_warehouse[table])
    assert reopened_warehouse.unused_folders() == [previous_dir]
    assert Folder(spark, source_dir).names() and Folder(spark, previous_dir).names()


def test_only_source_tables_may_be_missing(warehouse):
    assert warehouse["case_reviews"].isEmpty()
    with pytest.raises(KeyError, match="dim_account"):
        warehouse["dim_account"]


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish("1", "first")
    with pytest.raises(FileExistsError):
        folder.publish("1", "second")
    assert (folder.names(), folder.read("1")) == (["1"], "first")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with short_lived_scratch(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert [
        file.exists() for file in (existing_file, scoped_file, create_scratch_file())
    ] == [True, False, True]


def test_iterate_retains_only_final_checkpoint(spark):
    def increment_id(df):
        return materialize(df, "within").selectExpr("id + 1 AS id")

    with short_lived_scratch(spark):
        result_df = iterate(
            spark.range(1), increment_id, lambda df: df.first().id == 3, "test"
        )
        result_dir = Path(urlparse(result_df.inputFiles()[0]).path).parent
        assert to_multiset(result_df) == {(3,): 1} and list(
            result_dir.parent.iterdir()
        ) == [result_dir]


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "test")
