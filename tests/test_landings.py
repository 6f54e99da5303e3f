"""Landing streams: the same result as check SQL, however the lines are split and restarted."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from salescube.streaming import landings
from salescube.streaming.sources import RAW_SALES_SCHEMA, run_available

CASES = [
    (landings.streaming_correction_pairs, landings.STREAMING_CORRECTION_PAIRS_SQL),
    (landings.streaming_store_silence_alerts, landings.STREAMING_STORE_SILENCE_ALERTS_SQL),
    (landings.streaming_landing_bursts, landings.STREAMING_LANDING_BURSTS_SQL),
]
STREAMS = [
    (landings.start_correction_pairs, landings.read_correction_pairs, landings.STREAMING_CORRECTION_PAIRS_SQL),
    (landings.start_store_silence_alerts, landings.read_store_silence_alerts, landings.STREAMING_STORE_SILENCE_ALERTS_SQL),
    (landings.start_landing_bursts, landings.read_landing_bursts, landings.STREAMING_LANDING_BURSTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, medium, job, sql):
    assert assert_same_rows(job(spark, medium), sql, medium) > 0


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Lines made up for this test, in load order, as one table and as ten files of its parts."""
    rng, start = random.Random(8), dt.datetime(2023, 1, 1)
    folder = tmp_path_factory.mktemp("landed")
    rows, hours = [], 0.0
    for k in range(400):
        hours += rng.choice([0, 0, 0.5, 2, 2.01, 9, 30, 60])
        store = rng.choice(["1", " 2", "x", None]) if k % 100 < 60 else "3"
        rows.append((str(k % 60), f"{k}.5", str(k), store, "7", "p", start + dt.timedelta(hours=hours), f"f{k // 3}"))
        if rng.random() < 0.1:
            rows.append(rows[-1])
    table = spark.createDataFrame(rows, RAW_SALES_SCHEMA)
    table.coalesce(1).write.parquet(f"{folder}/whole")
    next((folder / "whole").glob("part-*")).rename(folder / "pos_sales.parquet")
    for name in ("calendar_days", "store_master", "product_master"):
        columns = {"calendar_days": "datekey string, datecalendarday string, datecalendaryear string, weeknumberofseason string, "
                                    "calendardate string", "store_master": "storeid string, channel string, country string",
                   "product_master": "productid string, division string, gender string, category string"}[name]
        spark.createDataFrame([], columns).coalesce(1).write.parquet(f"{folder}/{name}-empty")
        next((folder / f"{name}-empty").glob("part-*")).rename(folder / f"{name}.parquet")
    size = len(rows) // 10 + 1
    parts = [spark.createDataFrame(rows[at : at + size], RAW_SALES_SCHEMA) for at in range(0, len(rows), size)]
    return str(folder), parts


@pytest.mark.parametrize("start,read,sql", STREAMS, ids=[c[0].__name__ for c in STREAMS])
def test_many_batches_and_a_restart_give_the_same_rows(spark, landed, workdir, start, read, sql):
    folder, parts = landed
    for some in (parts[:4], parts[4:7], parts[7:]):
        for part in some:
            part.coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        run_available(start(spark, f"{workdir}/landing", f"{workdir}/table", f"{workdir}/checkpoint", files_a_batch=1))
    assert assert_same_rows(read(spark, f"{workdir}/table"), sql, folder) > 3


def test_a_stream_without_lines_has_empty_tables(spark, workdir):
    for _, read, _ in STREAMS:
        assert read(spark, f"{workdir}/nothing").count() == 0


def test_silence_is_told_while_it_lasts(spark, workdir):
    first, day = dt.datetime(2023, 1, 1), dt.timedelta(days=1)
    for rows in ([("1", first)], [("2", first + 8 * day)]):
        lines = spark.createDataFrame(rows, "storeId string, loadedAt timestamp")
        raw = lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in RAW_SALES_SCHEMA])
        raw.coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        run_available(landings.start_store_silence_alerts(spark, f"{workdir}/landing", f"{workdir}/table", f"{workdir}/checkpoint"))
    rows = landings.read_store_silence_alerts(spark, f"{workdir}/table").collect()
    assert [tuple(r) for r in rows] == [(1, first, first + 7 * day)]


def _land(spark, workdir, rows, columns, start):
    lines = spark.createDataFrame(rows, columns)
    lines.select(*[F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name)
                   for f in RAW_SALES_SCHEMA]).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
    run_available(start(spark, f"{workdir}/landing", f"{workdir}/table", f"{workdir}/checkpoint"))


def test_a_version_that_lands_late_leaves_newer_pairs_alone(spark, workdir):
    first, hour = dt.datetime(2023, 1, 1), dt.timedelta(hours=1)
    for hours in ([1, 3], [0]):
        _land(spark, workdir, [("a", first + h * hour) for h in hours], "saleId string, loadedAt timestamp", landings.start_correction_pairs)
    pairs = landings.read_correction_pairs(spark, f"{workdir}/table").select("loadedAt", "replacedLoadedAt").collect()
    assert sorted(tuple(r) for r in pairs) == [(first + hour, first), (first + 3 * hour, first + hour)]


def test_only_the_last_landing_of_each_store_is_kept(spark, workdir):
    first, hour = dt.datetime(2023, 1, 1), dt.timedelta(hours=1)
    rows = [(str(k % 2), first + k * hour) for k in range(50)]
    _land(spark, workdir, rows, "storeId string, loadedAt timestamp", landings.start_store_silence_alerts)
    assert spark.read.parquet(f"{workdir}/checkpoint/last-landings/0").count() == 2
