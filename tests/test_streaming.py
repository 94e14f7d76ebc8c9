"""Tests for streaming jobs on synthetic change events. Each batch uses a new job instance to simulate a restart."""

from datetime import date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from patronage import Shop
from patronage.schemas import FEED_SCHEMAS, RAW_SCHEMAS
from patronage.sources import versioned
from patronage.sources.versioned import VersionedTable
from patronage.streaming.catalog import ORDER_FILES, STREAMS, read_landing_stream
from patronage.streaming.orders import LiveOrders
from tests import tiny_shop
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    write_tables,
)

# Daylight saving time starts on this date in the session time zone, skipping 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9)


def at(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def make_order_change(
    change_id,
    order_id,
    hour,
    *,
    account="c01",
    status="created",
    change_type="upsert",
    delay=0,
):
    return (
        change_id,
        change_type,
        order_id,
        account,
        status,
        *[None] * 5,
        at(hour),
        at(hour + delay),
    )


def make_order_item_insert(
    change_id, order_id, hour, *, product="p1", price=10.0, delay=0
):
    return (
        change_id,
        "insert",
        order_id,
        1,
        product,
        "s1",
        None,
        price,
        1.0,
        at(hour),
        at(hour + delay),
    )


class LandingZoneWriter:
    """Writes rows to a streaming job's input folders and runs the job to process them."""

    def __init__(self, shop: Shop, folder: Path, job: str):
        self.shop = shop
        self.folder = folder
        self.setup = STREAMS[job]
        for name in self.setup.inputs:
            (folder / name).mkdir()

    def deliver(self, *rows_per_input):
        for name, rows in zip(self.setup.inputs, rows_per_input):
            pq.write_table(
                make_arrow_table((FEED_SCHEMAS | RAW_SCHEMAS)[name], rows),
                self.folder / name / f"{uuid4()}.parquet",
            )
        spark = self.shop.orders.sparkSession
        job = self.setup.build(spark, str(self.folder / "output"), self.shop)
        job.catch_up(
            *(
                read_landing_stream(spark, str(self.folder), name)
                for name in self.setup.inputs
            )
        )
        return job


@pytest.fixture
def landing(spark, tiny_dir, tmp_path):
    return lambda job: LandingZoneWriter(Shop.from_raw(spark, tiny_dir), tmp_path, job)


def test_resent_file_is_loaded_only_if_first_transfer_was_unreadable(landing, tmp_path):
    writer = landing("csv_ingest")
    for files in (
        {
            "10_1_a.csv": "Order ID\no1\no1\n",
            "11_2_b.csv": "order_id,ORDER_ID\no2,o2\n",
        },
        {
            "12_3_a.csv": "order_id\no3\n",
            "13_4_b.csv": "order_id\ntoo,wide\no4\n",
            "stray.txt": "order_id\no5\n",
        },
    ):
        for name, content in files.items():
            (tmp_path / ORDER_FILES / name).write_text(content)
        orders_df = writer.deliver().result()
    assert_same_rows(
        orders_df.select(*orders_df.columns[:3]),
        [(1, 1, "o1"), (1, 2, "o1"), (4, 2, "o4")],
    )


def test_late_event_merges_two_purchase_sessions(landing):
    writer = landing("purchase_sessions")
    assert (
        writer.deliver([make_order_change(1, "a", 2), make_order_change(2, "b", 3)])
        .result()
        .count()
        == 2
    )
    job = writer.deliver(
        [
            make_order_change(3, "c", 2.5, delay=24),
            make_order_change(4, "late", 3.1, delay=25),
        ]
    )
    assert_same_rows(job.result(), [("c01", at(2), at(3), 3)])


def test_partially_written_batch_is_replayed_without_duplicates(landing, monkeypatch):
    def fail_write(*_):
        raise OSError("planted failure")

    writer = landing("line_validation")
    valid_line = make_order_item_insert(1, "a", 1)
    writer.deliver([valid_line, valid_line])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted failure"
    ):
        patch.setattr(VersionedTable, "replace", fail_write)
        writer.deliver(
            [
                valid_line,
                make_order_item_insert(2, "b", 2),
                make_order_item_insert(3, "c", 2, price=-1.0),
                make_order_item_insert(4, "d", -30, delay=33),
            ]
        )

    job = writer.deliver()
    assert_same_rows(job.accepted.read().select("change_id"), [(1,), (2,)])
    assert_same_rows(
        job.quarantine.read().select("change_id", "outcome"),
        [(3, "negative"), (4, "late")],
    )
    expected_counts = [("accepted", 2), ("duplicate", 2), ("negative", 1), ("late", 1)]
    assert_same_rows(job.result().select("outcome", "row_count"), expected_counts)


def test_sliding_windows_deduplicate_lines_and_drop_those_over_a_day_late(landing):
    writer = landing("revenue_windows")
    line = make_order_item_insert(1, "a", 30, product="unlisted")
    writer.deliver([line])
    writer.deliver([line])
    job = writer.deliver(
        [
            make_order_item_insert(2, "b", 6, delay=24),
            make_order_item_insert(3, "late", 6, delay=24.1),
        ]
    )
    expected = [(at(hour), "unknown", 1, 11.0) for hour in (12, 18, 24, 30)]
    expected += [(at(hour), "alpha", 1, 11.0) for hour in (-12, -6, 0, 6)]
    assert_same_rows(job.result(), expected)


def test_line_is_unmatched_until_its_order_arrives(landing):
    writer = landing("order_line_join")
    initial_df = writer.deliver(
        [], [make_order_item_insert(1, "a", 2.5), make_order_item_insert(2, "a", 2.4)]
    ).result()
    assert_same_rows(
        initial_df.select("line_change_id", "order_change_id"), [(1, None), (2, None)]
    )
    final_df = writer.deliver(
        [make_order_change(9, "a", 3.5, delay=20)] * 2, []
    ).result()
    assert_same_rows(
        final_df.select("line_change_id", "created_at"), [(1, at(3.5)), (2, None)]
    )


def test_order_split_across_batches_is_counted_once(landing):
    writer = landing("customer_totals")
    lines = tiny_shop.TABLES["order_items"]
    assert_same_rows(
        writer.deliver(lines[:1]).result(),
        [("u1", datetime(2017, 11, 30, 23, 59, 59), 1, 1, 110.0)],
    )
    assert_same_rows(
        writer.deliver(lines[1:3]).result(),
        [("u1", datetime(2017, 12, 1, 0, 0, 1), 2, 3, 187.0)],
    )


def test_customer_totals_joins_tables_without_semi_join_prefilter(
    spark, tmp_path, monkeypatch
):
    tables = {
        "customers": [("shared", "u1"), ("shared", None), ("own", "u2")],
        "orders": [("a", "shared", "delivered"), ("b", "own", "delivered")],
    }
    writer = LandingZoneWriter(
        Shop.from_raw(spark, write_tables(tmp_path, tables)),
        tmp_path,
        "customer_totals",
    )
    monkeypatch.delattr(versioned, "matching")
    writer.deliver([("a", 1), ("b", 1), ("unknown", 1)])
    writer.deliver([("a", 2, "p", "s", None, 4.0, 1.0)])
    totals_df = writer.deliver([("a", 3)]).result()
    assert_same_rows(
        totals_df,
        [("u1", None, 1, 3, 5.0), (None, None, 1, 3, 5.0), ("u2", None, 1, 1, None)],
    )


def test_late_arriving_order_moves_buyer_to_earlier_cohort(landing):
    writer = landing("cohort_retention")
    orders = tiny_shop.TABLES["orders"]
    assert_same_rows(
        writer.deliver(orders[1:2]).result(), [(date(2017, 12, 1), 1, 0, 1, 100.0)]
    )
    expected = [(date(2017, 11, 1), 1, offset, 1, 100.0) for offset in (0, 1)]
    assert_same_rows(writer.deliver(orders[:2]).result(), expected)


def test_welcome_trigger_fires_once_when_earlier_order_arrives_late(landing):
    writer = landing("welcome_trigger")
    writer.deliver(
        [
            make_order_change(1, "b", 9, account="c12"),
            make_order_change(2, "regular", 9, account="c10"),
        ]
    )
    job = writer.deliver([make_order_change(3, "a", 1, account="c12", delay=500)])
    assert_same_rows(job.triggers.read(), [("u9", "b", at(9))])
    assert_same_rows(job.result(), [("u9", "a", at(1), at(9))])


def test_conversion_is_backdated_when_earlier_order_arrives_late(landing):
    writer = landing("winback_conversions")
    writer.deliver(
        [
            make_order_change(1, "b", 50),
            make_order_change(2, "not at risk", 50, account="c04"),
        ]
    )
    job = writer.deliver([make_order_change(3, "a", 1, account="c03", delay=500)])
    assert_same_rows(job.result(), [(START_TIME.date(), 1, 1, 1.0)])


def test_lapse_alert_fires_as_time_advances_and_is_retracted_by_late_event(landing):
    writer = landing("lapse_alerts")
    month_hours = 30 * 24
    assert writer.deliver([make_order_change(1, "a", 0)]).result().collect() == []
    alerts_df = writer.deliver(
        [make_order_change(2, "x", month_hours + 1, status="shipped")]
    ).result()
    assert_same_rows(alerts_df, [("u1", START_TIME, at(month_hours))])
    assert (
        writer.deliver([make_order_change(3, "b", month_hours, account="c02", delay=2)])
        .result()
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "name", ["customer_totals", "lapse_alerts", "purchase_sessions"]
)
def test_rows_read_by_small_batch_do_not_scale_with_history(
    spark, tmp_path, monkeypatch, name
):
    rows_read = []
    original_scan = VersionedTable._scan

    def counting_scan(table, paths):
        rows_read.extend(
            pq.read_metadata(file).num_rows
            for path in paths
            for file in Path(path).rglob("*.parquet")
        )
        return original_scan(table, paths)

    def make_input_row(index, hour):
        is_order_line = name == "customer_totals"
        return (
            (f"o{index}", hour)
            if is_order_line
            else make_order_change(index, f"o{index}", hour, account=f"c{index}")
        )

    def measure_rows_read(num_customers):
        tables = {
            "customers": [(f"c{i}", f"u{i}") for i in range(num_customers)],
            "orders": [(f"o{i}", f"c{i}", "delivered") for i in range(num_customers)],
        }
        folder = tmp_path / str(num_customers)
        writer = LandingZoneWriter(
            Shop.from_raw(spark, write_tables(folder, tables)), folder, name
        )
        writer.deliver([make_input_row(i, 1) for i in range(num_customers)])
        rows_read.clear()
        writer.deliver([make_input_row(7, 2)])
        return sum(rows_read)

    monkeypatch.setattr(versioned, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(VersionedTable, "_scan", counting_scan)
    assert 0 < measure_rows_read(1500) < 2 * measure_rows_read(150)


def test_running_job_processes_new_files(spark, tmp_path):
    job = LiveOrders(spark, str(tmp_path / "output"))
    input_dir = tmp_path / "order_changes"
    input_dir.mkdir()
    query = job.start(
        read_landing_stream(spark, str(tmp_path), input_dir.name),
        every="100 milliseconds",
        state_partitions=2,
    )
    try:
        for change_id in (1, 2):
            batch_df = make_dataframe(
                spark,
                FEED_SCHEMAS[input_dir.name],
                [make_order_change(change_id, "a", change_id)],
            )
            batch_df.write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
            assert job.result().first().changes == change_id
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
