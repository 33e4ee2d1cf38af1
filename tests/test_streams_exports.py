"""Feed streams against batch results, sink round trips and stand-in numbering."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from rxledger.model import CLAIMS
from rxledger.operators import cleanse
from rxledger.sources.raw import read_raw
from rxledger.sources.warehouse import Warehouse
from rxledger.streaming import feeds

from .rows import clean, raw_text


def _split_feed(spark, src_folder, table, out_folder):
    """Writes the raw feed as one Parquet file per arrival year, the way daily files would land."""
    df = spark.read.parquet(f"{src_folder}/{table}.parquet")
    years = sorted(r[0] for r in df.select(F.year("received_at")).distinct().collect())
    staging = f"{out_folder}/_staging"
    for y in years:
        df.where(F.year("received_at") == y).coalesce(1).write.parquet(f"{staging}/{y}")
    return years, staging


def _land(staging, year, feed_dir, table):
    part = glob.glob(f"{staging}/{year}/*.parquet")[0]
    shutil.copy(part, f"{feed_dir}/{table}_{year}.parquet")


def _batch_latest(spark, folder):
    lines = read_raw(spark, f"{folder}/claims.parquet", "claims")
    parsed = cleanse.parse_rows(lines, "claims").where(F.col(cleanse.REJECT).isNull() & F.col("claim_id").isNotNull())
    last = Window.partitionBy("claim_id").orderBy(*[F.col(c).desc() for c in ("received_at", "source_file", "line_no")])
    return parsed.withColumn("_r", F.row_number().over(last)).where("_r = 1").select(*CLAIMS.column_names, F.col("received_at").alias("last_received_at"))


@pytest.mark.parametrize("compact_every", [2, 16])
def test_claims_stream_restart_equals_batch(spark, odd_dir, scratch, compact_every):
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    years, staging = _split_feed(spark, odd_dir, "claims", scratch)
    wh = Warehouse(spark, f"{scratch}/wh")
    checkpoint = f"{scratch}/ckpt"
    half = len(years) // 2
    for y in years[:half]:
        _land(staging, y, feed_dir, "claims")
    def run():
        lines = feeds.feed_stream(spark, feed_dir, "claims", glob="claims_*.parquet", max_files=1)
        return feeds.ingest_claims(spark, lines, wh, checkpoint, compact_every=compact_every)

    run()
    for y in years[half:]:
        _land(staging, y, feed_dir, "claims")
    result = run()
    assert any(r.mode == "snapshot" for r in wh.commits()) == (compact_every < len(years))
    expected = _batch_latest(spark, odd_dir)
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_arrival_monitor_equals_batch_counts(spark, odd_dir, scratch):
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    years, staging = _split_feed(spark, odd_dir, "claims", scratch)
    for y in years:
        _land(staging, y, feed_dir, "claims")
    wh = Warehouse(spark, f"{scratch}/wh")
    result = feeds.monitor_arrivals(
        spark, feeds.feed_stream(spark, feed_dir, "claims", glob="claims_*.parquet", max_files=2), wh, f"{scratch}/ckpt"
    )
    lines = read_raw(spark, f"{odd_dir}/claims.parquet", "claims").dropDuplicates(["source_file", "line_no"])
    expected = lines.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("window_start")).agg(F.count("*").alias("lines"))
    got = {r.window_start: r.lines for r in result.collect()}
    want = {r.window_start: r.lines for r in expected.collect()}
    assert got == want
    assert sum(r.invalid_status_lines for r in result.collect()) > 0


def test_dispensing_sla_stream_equals_batch(spark, odd_dir, scratch):
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    years, staging = _split_feed(spark, odd_dir, "dispensing_events", scratch)
    for y in years:
        _land(staging, y, feed_dir, "dispensing_events")
    wh = Warehouse(spark, f"{scratch}/wh")
    result = feeds.dispensing_sla(
        spark, feeds.feed_stream(spark, feed_dir, "dispensing_events", glob="dispensing_events_*.parquet", max_files=1),
        wh, f"{scratch}/ckpt",
    )
    lines = cleanse.parse_rows(read_raw(spark, f"{odd_dir}/dispensing_events.parquet", "dispensing_events"), "dispensing_events")
    first = Window.partitionBy("dispense_id").orderBy("received_at", "source_file", "line_no")
    firsts = lines.where(F.col("dispense_id").isNotNull()).withColumn("_r", F.row_number().over(first)).where("_r = 1")
    on_time = firsts.where(F.col("dispense_date").isNotNull() & (F.col("received_at") < F.date_add("dispense_date", 31).cast("timestamp_ntz")))
    expected = on_time.groupBy("dispense_date", "delivery_method").agg(
        F.count("*").alias("events"), F.count_if(F.col("days_to_deliver") > 7).alias("late_deliveries")
    )
    got = sorted((r.dispense_date, r.delivery_method or "", r.events, r.late_deliveries) for r in result.collect())
    want = sorted((r.dispense_date, r.delivery_method or "", r.events, r.late_deliveries) for r in expected.collect())
    assert got == want


def test_csv_reader_numbers_lines_in_file_order(spark, scratch):
    from rxledger.sources.raw import read_csv_extract

    folder = f"{scratch}/csv"
    os.makedirs(folder)
    # Made-up delivered file with mixed-case padded headers and a quoted multi-line field.
    with open(f"{folder}/payers_01.csv", "w", encoding="utf-8") as f:
        f.write(' Payer_ID ,payer_name,PAYER_TYPE\nPAY1,"Plan, one",Commercial\nPAY2,"two\nlines",NA\nPAY3,,Government\n')
    df = read_csv_extract(spark, folder, "payers").orderBy("line_no").collect()
    assert [(r.payer_id, r.payer_name, r.payer_type, r.line_no) for r in df] == [
        ("PAY1", "Plan, one", "Commercial", 1), ("PAY2", "two\nlines", None, 2), ("PAY3", None, "Government", 3),
    ]
    assert {r.source_file for r in df} == {"payers_01.csv"}


def test_raw_builder_keeps_text(spark):
    assert raw_text(spark, "payers", [{"payer_name": "NA"}]).first().payer_name == "NA"


def test_csv_line_numbers_span_scan_splits(spark, scratch):
    from rxledger.sources.raw import read_csv_extract

    folder = f"{scratch}/big"
    os.makedirs(folder)
    # Made-up delivered files, large enough to be read in several splits each.
    for f in range(2):
        with open(f"{folder}/payers_{f}.csv", "w", encoding="utf-8") as out:
            out.write("payer_id,payer_name,payer_type\n")
            for i in range(1, 3001):
                out.write(f"P{f}_{i:05d},Plan number {i} with a longer name to fill bytes,Commercial\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
        df = read_csv_extract(spark, folder, "payers", multiline=False)
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 6000
    assert all(r.payer_id == f"P{r.source_file[7]}_{r.line_no:05d}" for r in rows)
