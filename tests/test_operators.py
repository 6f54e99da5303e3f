"""Operators on small rows built by the tests, including odd rows.

Every row here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from salescube.functions import lenient_bigint, lenient_double, lenient_int, unique_key
from salescube.operators.current import latest_versions, merge_latest
from salescube.operators.star import division_filter, division_semi_join, sales_with_calendar
from salescube.operators.weeks import fill_missing_weeks
from salescube.plans import reports
from salescube.sources import StarInputs, calendar_week_tags, typed_calendar, week_domain, write_per_key, write_table
from salescube.sources.sinks import UnsupportedFormatError


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_integer_rule_matches_lenient_cast(spark):
    texts = [" 5 ", "5.7", "-5.7", ".5", "1e3", "abc", "", "3000000000", "0412", "2.0", "+7", "-.5", None, "2,0", "5\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [5, 5, -5, 0, None, None, None, None, 412, 2, 7, 0, None, None, None]
    big = spark.createDataFrame([("3000000000",), ("12.9",)], "t STRING").select(lenient_bigint("t")).collect()
    assert [r[0] for r in big] == [3000000000, 12]


def test_decimal_rule(spark):
    texts = [" 264.26 ", "1e3", "NaN", "n/a", "488,14", "", "-28.86", None, ".5", "Infinity", "5\n", "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got == [264.26, 1000.0, None, None, None, None, -28.86, None, 0.5, None, None, None]


def test_unique_key_upper_cases_skips_nulls_and_keeps_spaces(spark):
    df = spark.createDataFrame(
        [(2019, "digital ", "APPAREL", None, " GOLF"), (2016, "outlet", "equipment", "unisex", "trail run"),
         (2021, "Store", "Footwear", "Kids", "straße")],
        "year INT, channel STRING, division STRING, gender STRING, category STRING",
    )
    keys = [r[0] for r in df.select(unique_key()).collect()]
    assert keys == ["2019_DIGITAL _APPAREL_ GOLF", "2016_OUTLET_EQUIPMENT_UNISEX_TRAIL RUN", "2021_STORE_FOOTWEAR_KIDS_STRASSE"]


def test_division_filter_and_semi_join(spark):
    sales = spark.createDataFrame(
        [(11, "0021"), (12, "0034"), (13, "0034"), (14, "0057"), (15, "0099"), (16, None)], "saleId INT, productId STRING"
    )
    product = spark.createDataFrame(
        [("0021", "FOOTWEAR"), ("0034", "EQUIPMENT"), ("0057", "APPAREL"), ("0057", "APPAREL")],
        "productId STRING, division STRING",
    )
    assert division_semi_join(sales, product, []).count() == 6
    kept = division_semi_join(sales, product, ["EQUIPMENT", "APPAREL"])
    assert sorted(r.saleId for r in kept.collect()) == [12, 13, 14]
    assert division_semi_join(sales, product, ["GARDEN"]).count() == 0
    assert division_filter(product, []).count() == 0
    assert division_filter(product, ["APPAREL"]).count() == 2


def _inputs(spark, sales_rows, calendar_rows, store_rows, product_rows):
    sales = spark.createDataFrame(
        sales_rows, "saleId BIGINT, netSales DOUBLE, salesUnits INT, storeId INT, dateId INT, productId STRING"
    )
    calendar = spark.createDataFrame(calendar_rows, "dateId INT, dayOfMonth INT, year INT, weekNumber INT")
    store = spark.createDataFrame(store_rows, "storeId INT, channel STRING, country STRING")
    product = spark.createDataFrame(product_rows, "productId STRING, division STRING, gender STRING, category STRING")
    return StarInputs(sales, calendar, store, product)


def test_weekly_cells_are_true_sums_not_multiplied_by_store_product_pairs(spark):
    inputs = _inputs(
        spark,
        [(1, 12.5, 1, 41, 501, "0021"), (2, 7.25, 3, 42, 501, "0021"), (3, 99.0, 5, 43, 508, "0021")],
        [(501, 14, 2017, 1), (508, 21, 2017, 2)],
        [(41, "Store", "X"), (42, "Store", "Y"), (43, "Store", "Y")],
        [("0021", "FOOTWEAR", "KIDS", "TENNIS")],
    )
    enriched = reports.enriched_from_inputs(inputs)
    weekly = reports.weekly_rows(enriched).collect()
    net = next(r for r in weekly if r.dataRowId == "Net Sales")
    assert (net.W1, net.W2, net.W3) == (19.75, 99.0, 0.0)
    dense = fill_missing_weeks(enriched, ["year", "channel", "division", "gender", "category"])
    assert dense.count() == 52
    assert dense.where("weekNumber = 1").first().netSales == 19.75


def test_seasons_share_week_cells_and_invalid_weeks_drop_everywhere(spark):
    inputs = _inputs(
        spark,
        [(1, 1.0, 1, 1, 1, "p"), (2, 2.0, 1, 1, 2, "p"), (3, 4.0, 1, 1, 3, "p"), (4, 8.0, 1, 1, 4, "p"),
         (5, 16.0, 1, 1, 5, "p")],
        [(1, 1, 2020, 2), (2, 2, 2020, 2), (3, 3, 2020, 0), (4, 4, 2020, 53), (5, 5, 2020, None)],
        [(1, "Store", "X")],
        [("p", "A", "B", "C")],
    )
    enriched = reports.enriched_from_inputs(inputs)
    yearly = reports.yearly_report(enriched).first()
    assert yearly.netSales == 3.0
    net = next(r for r in reports.weekly_rows(enriched).collect() if r.dataRowId == "Net Sales")
    assert net.W2 == 3.0


def test_null_year_kept_and_all_null_measure_rules(spark):
    inputs = _inputs(
        spark,
        [(1, None, None, 1, 1, "p"), (2, float("nan"), 3, 1, 2, "q"), (3, 10.0, 1, 1, 2, "q")],
        [(1, 1, None, 1), (2, 2, 2020, 1)],
        [(1, "Store", "X")],
        [("p", "A", "B", "C"), ("q", "A", "B", "D")],
    )
    enriched = reports.enriched_from_inputs(inputs)
    yearly = {r.category: r for r in reports.yearly_report(enriched).collect()}
    assert yearly["C"].year is None and yearly["C"].netSales is None and yearly["C"].salesUnits is None
    weekly = {(r.category, r.dataRowId): r for r in reports.weekly_rows(enriched).collect()}
    assert weekly[("C", "Net Sales")].year is None and weekly[("C", "Net Sales")].W1 == 0.0


def test_nan_text_loads_as_null(spark):
    df = spark.createDataFrame([("NaN",), ("10",)], "netSales STRING").select(lenient_double("netSales").alias("v"))
    assert sorted((r.v is None, r.v) for r in df.collect()) == [(False, 10.0), (True, None)]


def test_unknown_store_dropped_and_repeated_store_counts_twice(spark):
    inputs = _inputs(
        spark,
        [(1, 5.0, 1, 1, 1, "p"), (2, 7.0, 1, 9, 1, "p")],
        [(1, 1, 2020, 1)],
        [(1, "Store", "X"), (1, "Store", "X")],
        [("p", "A", "B", "C")],
    )
    yearly = reports.yearly_report(reports.enriched_from_inputs(inputs)).collect()
    assert [(r.netSales, r.salesUnits) for r in yearly] == [(10.0, 2)]


def test_key_collisions_keep_segments_apart(spark):
    inputs = _inputs(
        spark,
        [(1, 5.0, 1, 1, 1, "p"), (2, 7.0, 1, 2, 1, "p")],
        [(1, 1, 2020, 1)],
        [(1, "Digital", "X"), (2, "DIGITAL", "X")],
        [("p", "A", "B", " C")],
    )
    yearly = reports.yearly_report(reports.enriched_from_inputs(inputs)).collect()
    assert sorted((r.uniqueKey, r.netSales) for r in yearly) == [("2020_DIGITAL_A_B_ C", 5.0), ("2020_DIGITAL_A_B_ C", 7.0)]


def test_empty_weekly_report_keeps_full_schema(spark):
    inputs = _inputs(spark, [], [(1, 1, 2020, 1)], [(1, "Store", "X")], [("p", "A", "B", "C")])
    docs = reports.weekly_documents(reports.enriched_from_inputs(inputs, ["UNKNOWN"]))
    assert docs.count() == 0
    series = docs.schema["dataRows"].dataType.elementType
    assert [f.name for f in series["dataRow"].dataType.fields] == [f"W{n}" for n in range(1, 53)]
    assert reports.weekly_rows(reports.enriched_from_inputs(inputs)).columns == reports.WEEKLY_ROW_COLUMNS


def test_results_do_not_depend_on_partitioning(spark):
    rows = [(i, float(i % 7) + 0.25, i % 3, i % 4, 1 + i % 30, f"p{i % 5}") for i in range(400)]
    calendar = [(d, d, 2020, 1 + (d - 1) // 7) for d in range(1, 31)]
    stores = [(s, "Store" if s % 2 else "Digital", "X") for s in range(4)]
    products = [(f"p{p}", "A", "B", f"C{p}") for p in range(5)]
    inputs = _inputs(spark, rows, calendar, stores, products)
    one = reports.yearly_report(reports.enriched_from_inputs(inputs))
    spread = reports.yearly_report(
        reports.enriched_from_inputs(StarInputs(inputs.sales.repartition(7), inputs.calendar, inputs.store, inputs.product))
    )
    assert _rows(one) == _rows(spread)


def test_divisions_keep_every_product_row_of_a_kept_id(spark):
    inputs = _inputs(
        spark,
        [(1, 5.0, 1, 1, 1, "p")],
        [(1, 1, 2020, 1)],
        [(1, "Store", "X")],
        [("p", "APPAREL", "B", "C"), ("p", "FOOTWEAR", "B", "C")],
    )
    yearly = reports.yearly_report(reports.enriched_from_inputs(inputs, ["APPAREL"])).collect()
    assert sorted(r.division for r in yearly) == ["APPAREL", "FOOTWEAR"]


def test_week_domain_has_52_unpadded_tags(spark):
    weeks = week_domain(spark).orderBy("weekNumber").collect()
    assert len(weeks) == 52 and weeks[0].weekTag == "W1" and weeks[9].weekTag == "W10"


def test_calendar_week_tags_drop_invalid_weeks(spark):
    raw = spark.createDataFrame(
        [("1", "1", "2020", "  2"), ("2", "2 ", None, "0"), ("3", "3", "2020", "53"), ("4", "4", "2020", None)],
        "datekey STRING, datecalendarday STRING, datecalendaryear STRING, weeknumberofseason STRING",
    )
    tags = calendar_week_tags(typed_calendar(raw)).collect()
    assert [(r.dateId, r.weekTag) for r in tags] == [(1, "W2")]


def test_per_key_write_gives_one_folder_per_key(spark, workdir):
    docs = spark.createDataFrame(
        [("2020_A B", 1), ("2020_A#B", 2), ("2020_A/B", 3), ("2020_A/B", 4)], "uniqueKey STRING, v INT"
    )
    path = f"{workdir}/out"
    write_per_key(docs, path, fmt="json")
    back = spark.read.json(path)
    assert back.select("key").distinct().count() == 3
    assert sorted(r.uniqueKey for r in back.collect()) == ["2020_A B", "2020_A#B", "2020_A/B", "2020_A/B"]
    files = back.select("key", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("key").count().where("count > 1").count() == 0


def test_writes_refuse_existing_path_and_nested_csv(spark, workdir):
    df = spark.createDataFrame([(1,)], "v INT")
    write_table(df, f"{workdir}/t")
    with pytest.raises(Exception):
        write_table(df, f"{workdir}/t")
    nested = spark.createDataFrame([([1],)], "v ARRAY<INT>")
    with pytest.raises(UnsupportedFormatError):
        write_table(nested, f"{workdir}/csv", fmt="csv")


def test_latest_versions_is_a_law(spark):
    rows = [
        Row(saleId="1", netSales="10", salesUnits="1", storeId="1", dateId="1", productId="p", loadedAt=1, sourceFile="a"),
        Row(saleId="1", netSales="12", salesUnits="1", storeId="1", dateId="1", productId="p", loadedAt=5, sourceFile="b"),
        Row(saleId="1", netSales="12", salesUnits="1", storeId="1", dateId="1", productId="p", loadedAt=5, sourceFile="b"),
        Row(saleId="2", netSales="3", salesUnits="1", storeId="1", dateId="1", productId="q", loadedAt=2, sourceFile="a"),
        Row(saleId=None, netSales="3", salesUnits="1", storeId="1", dateId="1", productId="q", loadedAt=2, sourceFile="a"),
    ]
    df = spark.createDataFrame(rows).withColumn("loadedAt", F.timestamp_seconds("loadedAt"))
    whole = _rows(latest_versions(df))
    assert [(r[0], r[1]) for r in whole] == [("1", "12"), ("2", "3")]
    first, second = df.where("sourceFile = 'b'"), df.where("sourceFile <> 'b'")
    in_two = _rows(merge_latest(latest_versions(first), second))
    again = _rows(merge_latest(merge_latest(None, df), df))
    assert in_two == whole == again


def test_lenient_rules_of_integer_columns_agree(spark):
    raw = spark.createDataFrame([(" 12 ",), ("12.9",), ("-0",)], "t STRING")
    assert [r[0] for r in raw.select(lenient_int("t")).collect()] == [12, 12, 0]


def test_csv_reader_handles_crlf_reordered_and_extra_columns(spark, workdir):
    # Rows made up for the test, in the landed layout of a product list.
    text = "division,extra,productid,gender,category\r\nAPPAREL ,x,00560000000178,MENS, GOLF\r\n,y,00560000000255,,\r\n"
    path = f"{workdir}/product_master.csv"
    with open(path, "w", newline="") as handle:
        handle.write(text)
    from salescube.sources import read_csv_strings, typed_product

    rows = sorted(tuple(r) for r in typed_product(read_csv_strings(spark, path)).collect())
    assert rows == [("00560000000178", "APPAREL ", "MENS", " GOLF"), ("00560000000255", None, None, None)]


def test_filling_weeks_holds_no_column_for_each_week(spark):
    df = spark.createDataFrame([("a", 3, 1.5, 2), ("a", None, 1.0, 1), ("b", 60, 1.0, 1)], "k string, weekNumber int, netSales double, salesUnits int")
    dense = fill_missing_weeks(df, ["k"])
    assert "pivotfirst" not in dense._jdf.queryExecution().executedPlan().toString().lower()
    assert dense.count() == 104 and [tuple(r) for r in dense.where("netSales <> 0").collect()] == [("a", 3, "W3", 1.5, 2.0)]
