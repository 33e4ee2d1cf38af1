"""Feeds that land in any form and order, and text that only looks like numbers or dates."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rxledger import jobs
from rxledger.functions.text import money_or_zero, truncated_int
from rxledger.operators import cleanse
from rxledger.sources.raw import read_raw
from rxledger.sources.warehouse import Warehouse
from rxledger.streaming import feeds


def _same(a, b):
    return Counter(a.collect()) == Counter(b.collect())


@pytest.mark.parametrize("job, table", [
    (jobs.claims_stream_ingest, "claims"), (jobs.claims_arrival_monitor, "claims"), (jobs.dispensing_sla_stream, "dispensing_events"),
])
def test_folder_of_part_files_gives_the_same_as_one_file(spark, odd_dir, scratch, job, table):
    spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    found = job(spark, scratch)
    assert found.count() > 0
    assert _same(found, job(spark, odd_dir))


def test_lines_landing_late_and_copies_far_apart_count_once(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/claims.parquet")
    newest = lines.where(F.year("received_at") >= 2024)
    feed = f"{scratch}/feed"
    wh = Warehouse(spark, f"{scratch}/wh")
    for part in (newest, lines.where(F.year("received_at") < 2024), newest.limit(50)):
        part.coalesce(1).write.mode("append").parquet(feed)
        found = feeds.monitor_arrivals(spark, feeds.feed_stream(spark, feed, "claims", glob="*.parquet"), wh, f"{scratch}/ckpt")
    assert _same(found, jobs.claims_arrival_monitor(spark, odd_dir))


def test_new_checkpoint_on_a_stored_table_loses_and_repeats_nothing(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/claims.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    for k, part in enumerate((lines.where("line_no % 2 = 0"), lines)):
        part.coalesce(1).write.parquet(f"{scratch}/feed{k}")
        stream = feeds.feed_stream(spark, f"{scratch}/feed{k}", "claims", glob="*.parquet")
        found = feeds.ingest_claims(spark, stream, wh, f"{scratch}/ckpt{k}")
    assert _same(found, jobs.claims_stream_ingest(spark, odd_dir))


def test_number_before_a_line_break_is_no_number(spark):
    row = spark.createDataFrame([("12.50\n", "60\n")], "a string, b string").select(money_or_zero("a"), truncated_int("b", 30)).first()
    assert (float(row[0]), row[1]) == (0.0, 30)


def test_bad_date_fails_the_job_also_on_a_rejected_row(spark, odd_dir):
    raw = read_raw(spark, f"{odd_dir}/claims.parquet", "claims").limit(5)
    bad = raw.withColumns({"claim_status": F.lit("Unheard of"), "service_date": F.lit("2023-02-30")})
    with pytest.raises(PySparkException):
        cleanse.clean(bad, "claims").select("claim_id").collect()
