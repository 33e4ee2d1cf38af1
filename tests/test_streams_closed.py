"""Streams count each line once and never count finished hours and days again (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from rxledger.sources.warehouse import Warehouse
from rxledger.streaming import feeds

from .rows import raw_text


def _at(day: str, hour: int = 9) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def test_a_later_run_counts_only_the_hours_that_get_lines(spark, scratch):
    feed, wh = f"{scratch}/feed", Warehouse(spark, f"{scratch}/wh")
    line = lambda k, at, status="Approved": {"line_no": k, "received_at": at, "claim_status": status, "service_date": "2023-01-01"}
    batches = [
        [line(1, _at("2023-01-02")), line(2, _at("2023-01-02"), "?"), line(3, _at("2023-01-02", 10))],
        # A copy of a stored line, a line that lands late and a line of a new hour.
        [line(1, _at("2023-01-02")), line(4, _at("2023-01-02")), line(5, _at("2023-03-01"))],
    ]
    for rows in batches:
        raw_text(spark, "claims", rows).coalesce(1).write.mode("append").parquet(feed)
        found = feeds.monitor_arrivals(spark, feeds.feed_stream(spark, feed, "claims", glob="*.parquet"), wh, f"{scratch}/ckpt")
    assert [tuple(r) for r in found.collect()] == [(_at("2023-01-02"), 3, 1, 0), (_at("2023-01-02", 10), 1, 0, 0), (_at("2023-03-01"), 1, 0, 1)]
    counted = [wh.read_version("claims_arrivals_hours", v).count() for v in wh.versions("claims_arrivals_hours")]
    assert counted == [2, 2]


def test_final_days_are_let_go_and_an_id_sent_again_counts_once(spark, scratch):
    feed, wh = f"{scratch}/feed", Warehouse(spark, f"{scratch}/wh")
    line = lambda k, event, day, at, method="Courier", deliver="3": {
        "line_no": k, "dispense_id": event, "dispense_date": day, "received_at": at, "delivery_method": method, "days_to_deliver": deliver}
    batches = [
        [line(1, "E1", "2023-01-01", _at("2023-01-02")), line(2, "E2", "2023-01-01", _at("2023-01-31", 23), deliver="9"),
         line(3, "E3", "2023-01-01", _at("2023-02-01", 0)), line(4, "E4", "someday", _at("2023-01-05"))],
        # Ids sent again, one of them with another day, and an event of an open day.
        [line(5, "E1", "2023-02-20", _at("2023-02-21")), line(6, "E4", "2023-02-20", _at("2023-02-21")), line(7, "E5", "2023-02-20", _at("2023-02-21"), None)],
        [line(8, "E5", "2023-02-20", _at("2023-02-25"), "Courier"), line(9, "E6", "2023-04-01", _at("2023-04-02"))],
    ]
    open_events = []
    for rows in batches:
        raw_text(spark, "dispensing_events", rows).coalesce(1).write.mode("append").parquet(feed)
        found = feeds.dispensing_sla(spark, feeds.feed_stream(spark, feed, "dispensing_events", glob="*.parquet"), wh, f"{scratch}/ckpt")
        open_events.append(sorted(r.dispense_id for r in wh.read("dispensing_sla_open").collect()))
    day = dt.date
    assert [tuple(r) for r in found.collect()] == [
        (day(2023, 1, 1), "Courier", 2, 1, 50.0), (day(2023, 2, 20), None, 1, 0, 0.0), (day(2023, 4, 1), "Courier", 1, 0, 0.0)]
    assert open_events == [[], ["E5"], ["E6"]]
