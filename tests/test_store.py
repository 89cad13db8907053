from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from mirante.operators.keyed import last_write_wins
from mirante.session import get_shared_folder
from mirante.sources import store as store_module
from mirante.sources.store import ConcurrentWriteError, Store, Table
from tests.support import assert_same_rows, create_df, get_executed_plan, collect_rows

SCHEMA = {"key": "int", "value": "string"}
LOG_TABLE = Table("log", SCHEMA)
KEYED_TABLE = Table("keyed", SCHEMA, merge=last_write_wins("key"))
MART_TABLE = Table("mart", partition_by=("value",))


def reopen_store(store):
    return Store(store.spark, store.path)


def test_unwritten_table_reads_as_empty_or_raises_without_schema(store):
    assert store.read(LOG_TABLE).dtypes == list(SCHEMA.items())
    assert store.read(LOG_TABLE).isEmpty()
    with pytest.raises(LookupError):
        store.read(MART_TABLE)


def test_append_adds_rows_and_upsert_replaces_by_key(spark, store):
    for rows in ([(1, "old"), (2, "old")], [], [(2, None), (3, "new")]):
        row_counts = store.publish(
            append=dict.fromkeys(
                [LOG_TABLE, KEYED_TABLE], create_df(spark, SCHEMA, rows)
            )
        )
        assert row_counts == {LOG_TABLE: len(rows), KEYED_TABLE: len(rows)}
    assert reopen_store(store).read(LOG_TABLE).count() == 4
    assert_same_rows(
        reopen_store(store).read(KEYED_TABLE), [(1, "old"), (2, None), (3, "new")]
    )


def test_compaction_preserves_rows_and_avoids_merge_on_read(spark, store):
    for value in ("old", "new"):
        store.publish(append={KEYED_TABLE: create_df(spark, SCHEMA, [(1, value)])})
    assert store.unused_folders() == []
    store.compact(KEYED_TABLE)
    assert collect_rows(store.read(KEYED_TABLE)) == [(1, "new")]
    assert "Exchange" not in get_executed_plan(store.read(KEYED_TABLE))
    assert len(store.unused_folders()) == 2


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_FOLDERS", 3)
    expected = dict.fromkeys(range(100), "opening")
    store.publish(append={KEYED_TABLE: create_df(spark, SCHEMA, expected.items())})
    base_files = set(store.read(KEYED_TABLE).inputFiles())
    for i in range(7):
        expected[i % 3] = str(i)
        store.publish(append={KEYED_TABLE: create_df(spark, SCHEMA, [(i % 3, str(i))])})
    files = reopen_store(store).read(KEYED_TABLE).inputFiles()
    assert base_files <= set(files)
    assert len({file.rpartition("/")[0] for file in files}) <= 3
    assert_same_rows(reopen_store(store).read(KEYED_TABLE), expected.items())


def test_written_rows_are_visible_only_after_publish(spark, store):
    staged_write = store.write(LOG_TABLE, create_df(spark, SCHEMA, [(1, "a")]))
    assert (staged_write.row_count, collect_rows(store.read_back(staged_write))) == (
        1,
        [(1, "a")],
    )
    assert reopen_store(store).read(LOG_TABLE).isEmpty()
    store.publish(append={LOG_TABLE: staged_write})
    assert collect_rows(reopen_store(store).read(LOG_TABLE)) == [(1, "a")]


def test_readers_keep_their_snapshot_when_table_is_replaced(spark, store):
    old_df = store.replace(MART_TABLE, create_df(spark, SCHEMA, [(1, "2024-01")]))
    new_df = store.replace(
        MART_TABLE,
        create_df(spark, {"value": "string", "other": "double"}, [("2024-02", 0.5)]),
    )
    assert collect_rows(old_df) == [(1, "2024-01")]
    assert (new_df.columns, collect_rows(new_df)) == (
        ["value", "other"],
        [("2024-02", 0.5)],
    )


def test_failed_write_publishes_nothing(spark, store):
    valid_df = create_df(spark, SCHEMA, [(1, "a")])
    with pytest.raises(SparkRuntimeException):
        store.publish(
            append={
                LOG_TABLE: valid_df,
                KEYED_TABLE: valid_df.where("raise_error('failed') IS NULL"),
            },
            progress={"cursor": 1},
        )
    assert LOG_TABLE not in reopen_store(store)
    assert reopen_store(store).progress == {}


def test_second_concurrent_writer_is_rejected(spark, store):
    concurrent_store = reopen_store(store)
    store.publish(append={LOG_TABLE: create_df(spark, SCHEMA, [(1, "first")])})
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.publish(
            append={LOG_TABLE: create_df(spark, SCHEMA, [(2, "second")])}
        )
    assert collect_rows(reopen_store(store).read(LOG_TABLE)) == [(1, "first")]


def test_table_is_seeded_only_once(spark, store):
    for value in ("opening", "again"):
        store.seed({LOG_TABLE: create_df(spark, SCHEMA, [(1, value)])})
    assert collect_rows(store.read(LOG_TABLE)) == [(1, "opening")]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
