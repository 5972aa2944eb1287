"""Tests for streaming jobs under different batch boundaries, failures and batch replays."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starloom.crosscheck import load_crosscheck_sql
from starloom.jobs import JOBS
from starloom.schemas import CUSTOMER_UPDATES, LATE_TRANSACTIONS, STG_TRANSACTIONS
from starloom.sources.landed_files import FEED_FILES
from starloom.sources.store import TableStore
from starloom.star import open_star
from starloom.streaming import runner, sales
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    read_input,
    rows_of,
    sample_folder,
    write_inputs,
    write_table,
)


class StreamHarness:
    """Test harness that runs a streaming job on demand against a landing directory."""

    def __init__(self, spark, base_dir):
        self.landing = base_dir / "landing"
        self.checkpoint = base_dir / "checkpoint"
        self.landing.mkdir()
        self.store = TableStore(spark, str(base_dir / "tables"))

    def land(self, *rows) -> None:
        file_index = len(list(self.landing.iterdir()))
        write_table(
            self.landing / f"{file_index}.parquet", STG_TRANSACTIONS, list(rows)
        )

    def catch_up(self, job, bytes_per_batch=None) -> None:
        spark = self.store.spark
        source = runner.read_folder_stream(
            spark, str(self.landing), STG_TRANSACTIONS, bytes_per_batch
        )
        runner.start(source, job, self.store, str(self.checkpoint)).awaitTermination()


@pytest.fixture
def stream(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def masters(spark, tiny_shop):
    return open_star(spark, tiny_shop)


SALE = ("2019-06-01", "c1", 1, "10.00", 1)


def test_replayed_batch_is_counted_once(stream, masters):
    job = partial(sales.update_daily_revenue, masters)
    stream.land(SALE, SALE)

    # Simulate a crash after the batch is published but before Spark commits it to the checkpoint.
    class CrashingStore(TableStore):
        def _after_change(self):
            raise RuntimeError("lost")

    store, stream.store = stream.store, CrashingStore(
        stream.store.spark, stream.store.location
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        stream.catch_up(job)
    assert stream.store.release == 1
    stream.store = store
    stream.land(SALE)
    stream.catch_up(job)
    assert rows_of(store.read(sales.DAILY_REVENUE)) == [
        (day("2019-06-01"), 1, 1, 3, 30)
    ]


def test_failed_batch_publishes_nothing_and_is_retried(stream, masters):
    def failing_job(store, batch_df):
        sales.append_sales(masters, store, batch_df)
        raise RuntimeError("lost")

    stream.land(SALE, (None, "c1", 1, "1.00", 1))
    with pytest.raises(StreamingQueryException, match="lost"):
        stream.catch_up(failing_job)
    assert not stream.store.tables
    stream.catch_up(partial(sales.append_sales, masters))
    assert [stream.store.read(name).count() for name in stream.store.tables] == [1, 1]


def test_new_checkpoint_does_not_skip_initial_batches(stream, masters, tmp_path):
    job = partial(sales.update_daily_revenue, masters)
    stream.land(SALE)
    stream.catch_up(job)
    stream.checkpoint = tmp_path / "another"
    stream.catch_up(job)
    assert stream.store.read(sales.DAILY_REVENUE).first().units == 2


def test_far_future_date_does_not_drop_late_rows(stream, masters):
    for date in ("2099-12-31", "2019-12-31", "2019-01-01", "2019-12-31"):
        stream.land((date, "c1", 1, "1.00", 1))
    stream.catch_up(partial(sales.update_customer_totals, masters), bytes_per_batch=1)
    assert stream.store.release == 4
    totals = rows_of(sales.read_customer_totals(stream.store))
    assert totals == [("c1", 3, 3, 2, day("2019-01-01"), day("2019-12-31"))]


def test_group_can_leave_and_reenter_top_n(stream, masters):
    job = partial(sales.update_top_groups, masters, n=1)
    steps = [
        (1, "10.00", ("Lower", 10)),
        (2, "15.00", ("Upper", 15)),
        (1, "6.00", ("Lower", 16)),
    ]
    for article_id, price, expected_top in steps:
        stream.land(("2019-06-01", "c1", article_id, price, 1))
        stream.catch_up(job)
        assert rows_of(stream.store.read(sales.TOP_GROUPS)) == [
            ("Stockholm", 6, 1, *expected_top)
        ]


STREAM_INPUTS = {
    "stream_fact_load": STG_TRANSACTIONS,
    "stream_daily_revenue": STG_TRANSACTIONS,
    "stream_top_groups_by_region": STG_TRANSACTIONS,
    "stream_customer_totals": STG_TRANSACTIONS,
    "stream_late_sales_once": LATE_TRANSACTIONS,
    "stream_customer_upsert": CUSTOMER_UPDATES,
    "stream_file_intake": FEED_FILES,
}


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_resumes_after_crash(spark, tmp_path, monkeypatch, name):
    folder = sample_folder("sf0.001")
    table = STREAM_INPUTS[name]
    target = str(tmp_path / "target")
    rows = read_input(folder, table.name)
    for file_index in (0, 1):
        write_table(
            tmp_path / "landing" / f"{file_index}.parquet", table, rows[file_index::2]
        )
    stream_df = runner.read_folder_stream(
        spark, str(tmp_path / "landing"), table, bytes_per_batch=1
    )

    # Simulate a crash after the first batch is published but before Spark commits it.
    def crash_after_first_batch(store):
        if 0 in store.notes.values():
            raise RuntimeError("lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(TableStore, "_after_change", crash_after_first_batch)
        JOBS[name](spark, folder, target, stream_df)
    # The master data is already stored, so the restarted job does not need its feeds.
    resumed_df = JOBS[name](
        spark, write_inputs(tmp_path / "no feeds"), target, stream_df
    )
    if name in load_crosscheck_sql():
        assert_matches_sql(resumed_df, folder, load_crosscheck_sql()[name])
    else:
        assert_same_rows(rows_of(resumed_df), rows_of(JOBS[name](spark, folder)))
