"""Tests for streaming job recovery from mid-batch crashes, with late and duplicate payments."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.builders import parse_timestamp, create_dataframe, merchant, payment
from tests.compare import assert_rows_equal
from tests.plans import configured
from tillsight.sources.datasets import FEED, MERCHANTS
from tillsight.streaming.customers import DenialBurstsJob, ShoppingTripsJob
from tillsight.streaming.feed import FeedJob
from tillsight.streaming.quality import CleanSalesJob, QualityFunnelJob
from tillsight.streaming.revenue import HourlyRevenueJob, TopMerchantsJob


@pytest.fixture(autouse=True)
def few_state_stores(spark) -> Iterator[None]:
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def create_micro_batches(spark: SparkSession, *batches: list[dict]) -> list[DataFrame]:
    """Build micro-batches with sequential feed IDs, defaulting `received_at` to `purchase_date`."""
    feed_ids = count()

    def add_feed_metadata(row: dict) -> dict:
        return {"feed_id": next(feed_ids), "received_at": row["purchase_date"]} | row

    return [
        create_dataframe(spark, FEED, map(add_feed_metadata, batch)).coalesce(1)
        for batch in batches
    ]


@contextmanager
def crashing_after(owner: object, method: str) -> Iterator[None]:
    """Patch the method to raise after it completes, and assert that the streaming query fails."""
    original_method: Callable = getattr(owner, method)

    def call_then_raise(*args, **kwargs) -> None:
        original_method(*args, **kwargs)
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


def replay_with_crash(
    job: FeedJob, batches: list[DataFrame], owner: object, method: str
) -> DataFrame:
    """Process the first micro-batch, inject a crash in the second, then resume the job."""
    job.replay(batches[:1])
    with crashing_after(owner, method):
        job.replay(batches)
    return job.replay(batches)


def test_funnel_reclassifies_denial_as_clean_when_approved_duplicate_arrives(
    spark, tmp_path
):
    malformed = payment(city_id=None)
    outlier = payment(amount=-1.0)
    first_batch = [payment(authorized_flag="N"), malformed, outlier]
    second_batch = [payment(), payment(), malformed, outlier, payment("1970-01-01")]
    job = QualityFunnelJob(spark, tmp_path)
    actual = replay_with_crash(
        job,
        create_micro_batches(spark, first_batch, second_batch),
        job.counts,
        "replace",
    )
    assert dict(actual.collect()) == {
        "malformed": 2,
        "duplicate": 3,
        "invalid_timestamp": 1,
        "outlier_amount": 1,
        "denied": 0,
        "clean": 1,
    }
    quarantined = {
        1: "malformed",
        2: "outlier_amount",
        5: "malformed",
        7: "invalid_timestamp",
    }
    assert_rows_equal(
        job.quarantine.read().select("feed_id", "disposition"), quarantined.items()
    )


def test_clean_sales_are_appended_exactly_once_despite_invalid_duplicates(
    spark, tmp_path
):
    first_batch = [payment(amount=1.0), payment(amount=2.0, state_id=None)]
    second_batch = [payment(amount=1.0), payment(amount=2.0, category=None)]
    job = CleanSalesJob(
        spark, tmp_path, create_dataframe(spark, MERCHANTS, [merchant("m1", "Shop")])
    )
    actual = replay_with_crash(
        job, create_micro_batches(spark, first_batch, second_batch), job.sales, "append"
    )
    expected = [(0, "Shop", "books"), (3, "Shop", "Unknown category")]
    assert_rows_equal(actual.select("feed_id", "merchant", "category"), expected)


def test_future_event_time_drops_no_sales_and_late_rows_are_quarantined(
    spark, tmp_path
):
    next_day = parse_timestamp("2023-05-11 12:30")
    first_batch = [payment(), payment("2029-01-01 05:59", received_at=next_day)]
    second_batch = [
        payment(f"2023-05-10 {time}", received_at=next_day)
        for time in ("12:30", "12:29")
    ]
    job = HourlyRevenueJob(spark, tmp_path)
    actual = replay_with_crash(
        job, create_micro_batches(spark, first_batch, second_batch), job.hours, "update"
    )
    expected = [
        (parse_timestamp("2023-05-10 12:00"), 1, 20.0, 2),
        (parse_timestamp("2029-01-01 05:00"), 1, 10.0, 1),
    ]
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        spark.read.parquet(job.path("late_rows")).select("feed_id"), [(3,)]
    )


def test_unranked_merchant_can_enter_top_five(spark, tmp_path):
    first_batch = [payment(amount=10.0 * n, merchant_id=f"m{n}") for n in range(1, 7)]
    second_batch = [payment(amount=15.0), *first_batch]
    job = TopMerchantsJob(spark, tmp_path, create_dataframe(spark, MERCHANTS, []))
    actual = replay_with_crash(
        job,
        create_micro_batches(spark, first_batch, second_batch),
        job.totals,
        "update",
    )
    expected = [
        ("m6", 1, 60.0),
        ("m5", 2, 50.0),
        ("m4", 3, 40.0),
        ("m3", 4, 30.0),
        ("m1", 5, 25.0),
    ]
    assert_rows_equal(actual.select("merchant", "position", "purchase_total"), expected)


def test_late_denial_completes_burst_across_month_boundary(spark, tmp_path):
    def make_denial(time: str, merchant_id: str = "m1") -> dict:
        return payment(time, authorized_flag="N", merchant_id=merchant_id)

    first_batch = [
        make_denial("2023-01-31 23:55"),
        make_denial("2023-02-01 00:01"),
        make_denial("2023-02-01 00:10"),
    ]
    second_batch = [make_denial("2023-02-01 00:04:59.9", "m2"), first_batch[1]]
    job = DenialBurstsJob(spark, tmp_path)
    actual = replay_with_crash(
        job,
        create_micro_batches(spark, first_batch, second_batch),
        job.denials,
        "update",
    )
    assert_rows_equal(actual, [("c1", parse_timestamp("2023-01-31 23:55"), 3, 2, 30.0)])


@pytest.mark.parametrize("table", ["trips", "stops"])
def test_late_sale_merges_two_trips_across_month_boundary(spark, tmp_path, table):
    start = parse_timestamp("2023-01-31 23:30")
    end = parse_timestamp("2023-02-01 01:30")
    other_time = parse_timestamp("2023-02-01 00:45")
    first_batch = [
        payment(str(start)),
        payment(str(end)),
        payment(str(other_time), customer_id="c2"),
    ]
    second_batch = [payment("2023-02-01 00:30", merchant_id="m2"), first_batch[0]]
    job = ShoppingTripsJob(spark, tmp_path)
    actual = replay_with_crash(
        job,
        create_micro_batches(spark, first_batch, second_batch),
        getattr(job, table),
        "update",
    )
    assert_rows_equal(
        actual,
        [("c1", start, end, 3, 2, 30.0), ("c2", other_time, other_time, 1, 1, 10.0)],
    )


@pytest.mark.parametrize(
    ("kind", "flag", "written"),
    [
        (ShoppingTripsJob, "Y", {"trips": 2, "stops": 2}),
        (DenialBurstsJob, "N", {"alerts": 2, "denials": 2}),
        (TopMerchantsJob, "Y", {"ranking": 1, "totals": 1}),
    ],
)
def test_micro_batch_writes_only_changed_rows(spark, tmp_path, kind, flag, written):
    def make_payment(index: int, minute: int) -> dict:
        ids = {
            "customer_id": f"c{index}",
            "merchant_id": f"m{index}",
            "city_id": index % 9,
        }
        return payment(f"2023-05-10 12:0{minute}", authorized_flag=flag, **ids)

    first_batch = [
        make_payment(index, minute) for index in range(200) for minute in range(3)
    ]
    extra_args = (
        [create_dataframe(spark, MERCHANTS, [])] if kind is TopMerchantsJob else []
    )
    job = kind(spark, tmp_path, *extra_args)
    job.replay(
        create_micro_batches(spark, first_batch, [*first_batch, make_payment(0, 3)])
    )
    assert {
        name: getattr(job, name).pending_changes().count() for name in written
    } == written
