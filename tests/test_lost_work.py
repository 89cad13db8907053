"""Check that results stay correct after task retries and loss of cached blocks, as happens on executor failure."""

import pytest
from pyspark import TaskContext

from mirante.operators.ranking import number_rows
from mirante.session import cached
from mirante.sources.store import Table
from tests.support import assert_same_rows, collect_rows

ROW_COUNT = 60_000


@pytest.fixture
def failing_once(spark):
    """Return a range of ``ROW_COUNT`` rows whose tasks each fail their first attempt after emitting all rows."""

    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is gone")

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_after_last_batch, "id bigint"
    )


def test_retried_write_stores_and_counts_rows_exactly_once(store, failing_once):
    table = Table("numbers")
    assert store.publish(append={table: failing_once}) == {table: ROW_COUNT}
    assert_same_rows(store.read(table), zip(range(ROW_COUNT)))


@pytest.mark.parametrize("order", [[], ["id"]])
def test_retried_tasks_leave_no_gaps_in_row_numbers(
    failing_once, many_partitions, order
):
    assert_same_rows(
        number_rows(failing_once, "place", order),
        [(value, value + 1) for value in range(ROW_COUNT)],
    )


def test_recomputes_cached_rows_after_block_loss(spark):
    with cached(spark.range(100)) as df:
        rows_before = collect_rows(df)
        persisted_rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
        for rdd_id in persisted_rdd_ids:
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        assert persisted_rdd_ids
        assert collect_rows(df.where("id >= 0")) == rows_before
