"""Jobs whose results are checked against brute-force versions, round trips or laws."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salescube.plans import analytics, estimates, loading, reports, requests, seasonal
from salescube.sources import (
    SALES_TABLE,
    MissingColumnError,
    load_star_inputs,
    read_raw,
    table_path,
    typed_sales,
)
from salescube.streaming import jobs as streaming


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_required_column_fails_before_any_job(spark, small, workdir):
    for name in ("calendar_days", "store_master", "product_master"):
        spark.read.parquet(table_path(small, name)).write.parquet(table_path(workdir, name))
    spark.read.parquet(table_path(small, SALES_TABLE)).drop("dateId").write.parquet(table_path(workdir, SALES_TABLE))
    with pytest.raises(MissingColumnError):
        load_star_inputs(spark, workdir)


def test_reordered_and_extra_columns_give_the_same_typed_table(spark, small, workdir):
    raw = spark.read.parquet(table_path(small, SALES_TABLE))
    shuffled = raw.select(*reversed(raw.columns)).withColumn("extra", F.lit("x"))
    assert _sorted(typed_sales(shuffled)) == _sorted(typed_sales(raw))


def test_smoothing_matches_the_recursion(spark, small):
    smoothed = analytics.smoothed_weekly_net(spark, small)
    dense = analytics.cumulative_weekly_net(spark, small)
    keys = ["year", "channel", "division", "gender", "category"]
    weeks = {}
    for r in dense.collect():
        weeks.setdefault(tuple(r[k] for k in keys), {})[r.weekNumber] = r.weekNet
    expected = {}
    for key, cells in weeks.items():
        s = cells[1]
        expected[key + (1,)] = s
        for n in range(2, 53):
            s = 0.3 * cells[n] + 0.7 * s
            expected[key + (n,)] = s
    got = {tuple(r[k] for k in keys) + (r.weekNumber,): r.smoothed for r in smoothed.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-6 * max(1.0, abs(expected[k])) for k in got)


def test_approximate_distinct_products_within_tolerance(spark, medium):
    enriched = reports.load_enriched(spark, medium)
    exact = enriched.groupBy(*reports.SEGMENT).agg(F.countDistinct("productId").alias("exact"))
    approx = estimates.approx_distinct_products_per_segment(spark, medium)
    keys = reports.SEGMENT
    e = {tuple(r[k] for k in keys): r.exact for r in exact.collect()}
    a = {tuple(r[k] for k in keys): r.estimatedProducts for r in approx.collect()}
    assert e.keys() == a.keys()
    for k, n in e.items():
        if n <= 100:
            assert a[k] == n
        else:
            assert abs(a[k] - n) <= 0.05 * n


def test_approximate_quantiles_are_actual_values_near_their_rank(spark, small):
    enriched = reports.load_enriched(spark, small).where(F.col("netSales").isNotNull())
    values = {}
    for r in enriched.select("division", "year", "netSales").collect():
        values.setdefault((r.division, r.year), []).append(r.netSales)
    for r in estimates.approx_line_value_quantiles(spark, small).collect():
        group = sorted(values[(r.division, r.year)])
        assert r.lines == len(group)
        for q, v in ((0.5, r.median), (0.9, r.p90)):
            positions = [i for i, x in enumerate(group) if x == v]
            assert positions
            target = q * len(group)
            assert min(abs(p - target) for p in positions) <= max(1, 0.01 * len(group)) + 1


def test_heavy_products_cover_every_product_over_one_percent(spark, small):
    enriched = reports.load_enriched(spark, small)
    units = enriched.groupBy("year", "productId").agg(F.sum(F.coalesce("salesUnits", F.lit(0))).alias("u"))
    totals = {r.year: r.t for r in units.groupBy("year").agg(F.sum("u").alias("t")).collect()}
    shares = {(r.year, r.productId): r.u / totals[r.year] for r in units.collect() if totals[r.year]}
    found = {(r.year, r.productId): r.estimatedShare for r in estimates.approx_top_products_by_units(spark, small).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(found)
    assert all(shares[k] >= 0.009 and abs(found[k] - shares[k]) <= 0.001 for k in found)


def test_quarantine_writes_accepted_and_rejected_lines(spark, odd, workdir):
    raw = read_raw(spark, odd, SALES_TABLE)
    loading.load_with_quarantine(raw, f"{workdir}/sales", f"{workdir}/quarantine", load_id="a")
    accepted = spark.read.parquet(f"{workdir}/sales")
    rejected = spark.read.parquet(f"{workdir}/quarantine")
    accepted_lines = accepted.count()
    assert accepted_lines + rejected.count() == raw.count()
    assert rejected.where("rejectReason IS NULL").count() == 0
    assert set(rejected.columns) == set(raw.columns) | {"rejectReason", "load"}
    reasons = {r.rejectReason for r in rejected.select("rejectReason").distinct().collect()}
    assert reasons <= {"productId", "storeId", "dateId", "netSales", "salesUnits"}
    loading.load_with_quarantine(raw, f"{workdir}/sales", f"{workdir}/quarantine", load_id="a")
    assert spark.read.parquet(f"{workdir}/sales").count() == accepted_lines
    loading.load_with_quarantine(raw, f"{workdir}/sales", f"{workdir}/quarantine", load_id="b")
    assert spark.read.parquet(f"{workdir}/sales").count() == 2 * accepted_lines
    clean = raw.where("productId IS NOT NULL").limit(0)
    loading.load_with_quarantine(clean, f"{workdir}/sales", f"{workdir}/quarantine", load_id="b")
    assert spark.read.parquet(f"{workdir}/quarantine").where("load = 'b'").count() == 0


def test_requested_runs_write_valid_requests_only(spark, small, workdir):
    outcome = requests.run_requests(spark, small, read_raw(spark, small, "report_requests"), f"{workdir}/runs")
    rows = outcome.collect()
    assert all(r.ran == r.valid for r in rows)
    for r in rows:
        if r.ran:
            assert Path(r.writtenTo).exists()
            written = spark.read.format(r.outputFormat.lower()).load(r.writtenTo)
            assert ("dataRows" in written.columns) == (r.granularity == "Weekly")
    yearly = [r for r in rows if r.ran and r.granularity == "Yearly" and r.outputFormat.lower() == "json"]
    assert yearly
    assert "Net Sales" in spark.read.json(yearly[0].writtenTo).columns
    listed = {r.requestId: [d for d in r.divisions or [] if d] for r in read_raw(spark, small, "report_requests").collect()}
    for granularity in ("Weekly", "Yearly"):
        r = next(r for r in rows if r.ran and r.granularity == granularity and listed[r.requestId])
        direct = reports.sales_report(load_star_inputs(spark, small), granularity, listed[r.requestId])
        fmt = r.outputFormat.lower()
        if granularity == "Weekly":
            written = reports.flatten_documents(loading.read_weekly_documents(spark, r.writtenTo, fmt))
            direct = reports.flatten_documents(direct)
        else:
            written = reports.yearly_from_output(spark.read.format(fmt).load(r.writtenTo))
        assert direct.count() and _close(written, direct)


def _land(spark, source, folder, pieces):
    """Split landed lines by load time into separate files, as if they arrived one by one."""
    raw = spark.read.parquet(table_path(source, SALES_TABLE))
    lo, hi = raw.agg(F.min("loadedAt"), F.max("loadedAt")).first()
    cuts = [lo + (hi - lo) * i / pieces for i in range(pieces)] + [None]
    files = []
    for i in range(pieces):
        part = raw.where(F.col("loadedAt") >= F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            part = part.where(F.col("loadedAt") < F.lit(cuts[i + 1]))
        target = Path(folder) / f"landed-{i}.parquet"
        part.toPandas().to_parquet(target, coerce_timestamps="us")
        files.append(target)
    return files


def test_stream_resumes_after_a_stop_without_losing_or_double_counting(spark, small, workdir):
    landing = Path(workdir) / "landing"
    landing.mkdir()
    staged = Path(workdir) / "staged"
    staged.mkdir()
    files = _land(spark, small, staged, 3)
    table, checkpoint = f"{workdir}/table", f"{workdir}/checkpoint"
    for i, f in enumerate(files):
        (landing / f.name).write_bytes(f.read_bytes())
        streaming.run_available(streaming.start_yearly_report(spark, small, str(landing), table, checkpoint))
        if i == 0:
            streaming.run_available(streaming.start_yearly_report(spark, small, str(landing), table, checkpoint))
    streamed = streaming.read_changes(spark, table, streaming.SEGMENT, streaming.YEARLY_SCHEMA)
    batch = reports.yearly_output(reports.yearly_report(reports.load_enriched(spark, small)))
    assert _close(streamed, batch)


def _close(a, b):
    ra, rb = _sorted(a.select(*b.columns)), _sorted(b)
    if len(ra) != len(rb):
        return False
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > 1e-6 * max(1.0, abs(v)):
                    return False
            elif u != v:
                return False
    return True


def test_dedup_stream_keeps_one_row_per_sale_and_load(spark, small, workdir):
    landing = Path(workdir) / "landing"
    landing.mkdir()
    files = _land(spark, small, landing, 3)
    again = landing / "redelivered.parquet"
    again.write_bytes(files[1].read_bytes())
    out, checkpoint = f"{workdir}/out", f"{workdir}/checkpoint"
    streaming.run_available(streaming.start_sales_dedup(spark, str(landing), out, checkpoint))
    streaming.run_available(streaming.start_sales_dedup(spark, str(landing), out, checkpoint))
    result = spark.read.parquet(out)
    distinct = spark.read.parquet(table_path(small, SALES_TABLE)).select("saleId", "loadedAt").distinct().count()
    assert result.count() == distinct
    assert result.select("saleId", "loadedAt").distinct().count() == distinct


def test_dedup_stream_keeps_a_first_line_however_old(spark, small, workdir):
    landing = Path(workdir) / "landing"
    lines = read_raw(spark, small, SALES_TABLE).orderBy("loadedAt", "saleId")
    newest, oldest = lines.tail(1), lines.head(1)
    for rows in (newest, oldest, oldest):
        spark.createDataFrame(rows, lines.schema).write.mode("append").parquet(str(landing))
        streaming.run_available(streaming.start_sales_dedup(spark, str(landing), f"{workdir}/out", f"{workdir}/checkpoint"))
    found = {r.saleId for r in spark.read.parquet(f"{workdir}/out").collect()}
    assert found == {newest[0].saleId, oldest[0].saleId} and spark.read.parquet(f"{workdir}/out").count() == 2


def test_season_inference_restarts_weeks_each_season(spark, small):
    inferred = seasonal.calendar_season_inference(spark, small)
    bad = inferred.where((F.col("weekOfYear") != (F.col("season") - 1) * 13 + F.col("weekNumber")))
    assert bad.count() == 0
    assert inferred.agg(F.max("season")).first()[0] >= 4


def test_forecast_and_clusters_cover_their_inputs(spark, small):
    forecast = seasonal.weekly_net_forecast(spark, small)
    weeks = forecast.groupBy("channel", "division", "gender", "category").agg(F.count("*").alias("n"))
    assert weeks.where("n <> 52").count() == 0
    clusters = seasonal.store_profile_clustering(spark, small)
    stores = reports.load_enriched(spark, small).select("storeId").distinct().count()
    assert clusters.count() == stores
    assert clusters.where("peakWeek < 1 OR peakWeek > 52").count() == 0


def test_sampled_estimate_is_close_to_the_whole(spark, medium):
    sampled = estimates.sampled_segment_estimate(spark, medium)
    total = reports.load_enriched(spark, medium).agg(F.sum("netSales")).first()[0]
    estimate = sampled.agg(F.sum("estimatedNet")).first()[0]
    assert abs(estimate - total) < 0.1 * abs(total)


@pytest.mark.parametrize("which", ["alerts", "monitor", "daily"])
def test_growing_stream_tables_over_several_batches_match_the_whole(spark, small, workdir, which):
    from compare import assert_same_rows

    landing = Path(workdir) / "landing"
    landing.mkdir()
    staged = Path(workdir) / "staged"
    staged.mkdir()
    table, checkpoint = f"{workdir}/table", f"{workdir}/checkpoint"
    for f in _land(spark, small, staged, 3):
        (landing / f.name).write_bytes(f.read_bytes())
        if which == "alerts":
            query = streaming.start_new_product_alerts(spark, str(landing), table, checkpoint)
        elif which == "monitor":
            query = streaming.start_load_monitor(spark, small, str(landing), table, checkpoint)
        else:
            query = streaming.start_late_cutoff_daily_totals(spark, small, str(landing), table, checkpoint)
        streaming.run_available(query)
    if which == "alerts":
        result = spark.read.parquet(table)  # every alert written, so a repeated one shows
        assert_same_rows(result.select("productId", "saleId", "storeId", "loadedAt"),
                         streaming.STREAMING_NEW_PRODUCT_ALERTS_SQL, small)
    elif which == "monitor":
        result = streaming.read_load_monitor(spark, table)
        assert_same_rows(result, streaming.STREAMING_LOAD_MONITOR_SQL, small)
    else:
        result = streaming.read_daily_totals(spark, table)
        assert_same_rows(result, streaming.STREAMING_LATE_CUTOFF_DAILY_TOTALS_SQL, small)


def test_year_rebuild_replaces_only_that_year(spark, small, workdir):
    path = f"{workdir}/weekly"
    documents = reports.weekly_documents(reports.load_enriched(spark, small))
    documents.write.partitionBy("year").parquet(path)
    before = {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet") if "year=2021" not in str(p)}
    old_2021 = {p.name for p in (Path(path) / "year=2021").glob("*.parquet")}
    loading.rebuild_weekly_year(spark, small, path, 2021)
    after = {p: p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet") if "year=2021" not in str(p)}
    assert before == after
    assert {p.name for p in (Path(path) / "year=2021").glob("*.parquet")} != old_2021
    rebuilt = spark.read.parquet(path).where("year = 2021")
    expected = documents.where("year = 2021")
    assert rebuilt.count() == expected.count()
    assert _sorted(rebuilt.select("uniqueKey", "channel")) == _sorted(expected.select("uniqueKey", "channel"))


def test_merge_rewrites_only_the_periods_it_touches(spark, workdir):
    """Rows are made up for the test: sale 1 moves to another period, and 4 has no usable day."""
    schema = loading.CURRENT_SALES_SCHEMA.replace("TIMESTAMP", "STRING")

    def lines(*rows):
        found = [(sale, net, "1", "7", day, "p", f"2020-01-{at:02d} 00:00:00", "f") for sale, net, day, at in rows]
        return spark.createDataFrame(found, schema).withColumn("loadedAt", F.to_timestamp("loadedAt"))

    def current():
        return sorted(tuple(r) for r in loading.read_current_sales(spark, table).select("saleId", "netSales", "dateId").collect())

    def files():
        return set(loading.read_current_sales(spark, table).inputFiles())

    table = f"{workdir}/current"
    loading.upsert_current_sales(spark, table, lines())
    assert current() == []
    loading.upsert_current_sales(
        spark, table, lines(("1", "10", "5", 1), ("2", "20", "400", 1), ("3", "30", "900", 1), ("4", "40", "soon", 1), (None, "9", "5", 1)))
    before = files()
    correction = lines(("1", "11", "401", 2))
    loading.upsert_current_sales(spark, table, correction)
    expected = [("1", "11", "401"), ("2", "20", "400"), ("3", "30", "900"), ("4", "40", "soon")]
    assert current() == expected
    assert len(before & files()) == 2  # sales 3 and 4 stay in their files
    loading.upsert_current_sales(spark, table, correction)
    assert current() == expected


def test_forecast_beats_last_year_and_zero_on_a_held_out_year(spark, medium):
    keys = ["channel", "division", "gender", "category", "weekNumber"]
    totals = seasonal.label_week_totals(spark, medium)
    last = totals.agg(F.max("year")).first()[0]
    forecast = seasonal.forecast_weeks(totals.where(F.col("year") < last))
    assert forecast.select("forecastYear").distinct().first()[0] == last

    def weekly(year, name):
        return totals.where(F.col("year") == year).select(*keys, F.col("netSales").alias(name))

    scored = forecast.join(weekly(last, "actual"), keys).join(weekly(last - 1, "previous"), keys, "left").fillna(0.0, ["previous"])

    def errors(rows):
        return rows.agg(
            F.sum(F.abs(F.col("forecastNet") - F.col("actual"))),
            F.sum(F.abs(F.col("previous") - F.col("actual"))),
            F.sum(F.abs("actual")),
        ).first()

    by_label = errors(scored)
    sums = [F.sum(c).alias(c) for c in ("forecastNet", "actual", "previous")]
    by_week = errors(scored.groupBy("weekNumber").agg(*sums))
    print(by_label, by_week)
    assert by_label[0] < by_label[1] < by_label[2]
    assert by_week[0] < by_week[1] < by_week[2]


def _week_totals(spark, rows):
    """Revenue of made-up product lines: (category, year, week, net)."""
    schema = "channel string, division string, gender string, category string, year int, weekNumber int, netSales double"
    return spark.createDataFrame([("Store", "APPAREL", None, *r) for r in rows], schema)


def test_forecast_keeps_the_level_of_the_latest_year(spark):
    rows = [("NEW", 2023, 40, 300.0), ("OLD", 2021, 2, 100.0), ("OLD", 2022, 2, 200.0), ("OLD", 2023, 2, 300.0),
            ("ENDED", 2022, 5, 50.0)]
    found = {(r.category, r.weekNumber): r.forecastNet for r in seasonal.forecast_weeks(_week_totals(spark, rows)).collect()}
    assert len(found) == 3 * 52
    assert {k: v for k, v in found.items() if v} == {("NEW", 40): 300.0, ("OLD", 2): 300.0}


def test_stores_with_different_seasons_fall_into_different_groups(spark):
    # Made-up stores: five sell in spring, five in the last weeks of the year.
    rows = [(store, week + store % 2, 10.0 * store) for store in range(1, 11) for week in ([12, 14] if store <= 5 else [48, 50])]
    lines = spark.createDataFrame(rows, "storeId int, weekNumber int, netSales double")
    groups = {r.storeId: (r.cluster, r.peakWeek) for r in seasonal.cluster_stores(seasonal.store_week_profiles(lines), 2).collect()}
    assert all(groups[s][1] < 26 for s in range(1, 6)) and all(groups[s][1] > 26 for s in range(6, 11))


def test_report_job_from_csv_inputs_to_json_and_parquet(spark, small, workdir):
    from compare import assert_same_rows
    from salescube.plans import report_jobs

    base = f"{workdir}/csv"
    names = {"pos_sales": "tills.csv", "calendar_days": "days.csv", "store_master": "shops.csv", "product_master": "range.csv"}
    for name, file_name in names.items():
        (
            spark.read.parquet(table_path(small, name))
            .write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("escape", '"')
            .csv(f"{base}/{file_name}")
        )
    weekly, yearly = f"{workdir}/weekly", f"{workdir}/yearly"
    reports.sales_report_job(spark, base, [], "Weekly", weekly, fmt="json", input_format="csv", file_names=names, folder_per_key=True)
    reports.sales_report_job(spark, base, [], "Yearly", yearly, fmt="parquet", input_format="csv", file_names=names)
    with pytest.raises(Exception):
        reports.sales_report_job(spark, base, [], "Yearly", yearly, fmt="parquet", input_format="csv", file_names=names)
    assert_same_rows(reports.yearly_from_output(spark.read.parquet(yearly)), report_jobs.YEARLY_SALES_REPORT_SQL, small)
    documents = loading.read_weekly_documents(spark, weekly)
    assert_same_rows(reports.flatten_documents(documents), report_jobs.WEEKLY_SALES_REPORT_SQL, small)


def test_forecast_backtest_matches_a_brute_force_scoring(spark, medium):
    labels = ["channel", "division", "gender", "category"]
    totals = seasonal.label_week_totals(spark, medium)
    backtest = {tuple(r[k] for k in labels): r for r in seasonal.score_forecast(totals).collect()}
    newest = totals.agg(F.max("year")).first()[0]
    sold, keys = {}, set()
    for r in totals.where(F.col("year") >= newest - 1).collect():
        key = tuple(r[k] for k in labels)
        keys.add(key)
        sold[key, r.year, r.weekNumber] = r.netSales
    assert max(week for _, _, week in sold) == 52
    forecast = {}
    for r in seasonal.forecast_weeks(totals.where(F.col("year") < newest)).collect():
        key = tuple(r[k] for k in labels)
        keys.add(key)
        forecast[key, r.weekNumber] = r.forecastNet
    assert keys == backtest.keys()
    for key, row in backtest.items():
        weeks = [(sold.get((key, newest, w), 0.0), sold.get((key, newest - 1, w), 0.0), forecast.get((key, w), 0.0))
                 for w in range(1, 53)]
        assert row.backtestYear == newest
        assert row.actualNet == pytest.approx(sum(a for a, _, _ in weeks), abs=1e-4)
        assert row.absError == pytest.approx(sum(abs(f - a) for a, _, f in weeks), abs=1e-4)
        assert row.lastYearAbsError == pytest.approx(sum(abs(p - a) for a, p, _ in weeks), abs=1e-4)
