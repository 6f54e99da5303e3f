"""Silent stores, missing products, baskets and the stored product tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from salescube.plans import baskets, coverage, product_tables

CASES = [
    (coverage.store_silent_periods, coverage.STORE_SILENT_PERIODS_SQL),
    (coverage.assortment_gaps, coverage.ASSORTMENT_GAPS_SQL),
    (baskets.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (product_tables.sales_table_by_product, product_tables.SALES_TABLE_BY_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, small, job, sql):
    assert assert_same_rows(job(spark, small), sql, small) > 0


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_job_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert assert_same_rows(job(spark, odd), sql, odd) >= 0


def test_silent_periods_equal_a_loop_over_the_days(spark):
    rng, start = random.Random(6), dt.date(2023, 1, 30)
    sold = {(store, rng.randrange(20)) for store in range(5) for _ in range(3 * store)}
    days = sorted({day for _, day in sold})
    want = []
    for store in range(5):
        run = []
        for day in range(days[0], days[-1] + 2):
            if day <= days[-1] and (store, day) not in sold:
                run.append(day)
            elif run:
                want.append((store, start + dt.timedelta(run[0]), start + dt.timedelta(run[-1])))
                run = []
    stores = spark.createDataFrame([(s,) for s in range(5)], "storeId int")
    table = spark.createDataFrame([(s, start + dt.timedelta(d)) for s, d in sold], "storeId int, day date")
    assert sorted(map(tuple, coverage.silent_periods(stores, table).collect())) == want
    assert coverage.silent_periods(stores, table.limit(0)).count() == 0


def test_frequent_sets_of_every_size_equal_counting_all_subsets(spark):
    rng = random.Random(7)
    orders = [rng.sample(range(12), rng.randint(1, 6)) for _ in range(40)]
    counts = Counter(s for o in orders for k in range(1, 7) for s in itertools.combinations(sorted(o), k))
    want = {
        (tuple(x for x in items if x != product), product): (n, n / counts[tuple(x for x in items if x != product)])
        for items, n in counts.items() if n >= 2 and len(items) > 1 for product in items
    }
    found = baskets.frequent_sets(spark.createDataFrame([(o,) for o in orders], "items array<long>")).collect()
    assert {(tuple(sorted(r["given"])), r["product"]): (r["baskets"], r["confidence"]) for r in found} == want
    assert len(found) == len(want)
    for few in ([], [([1, 2],)]):
        assert baskets.frequent_sets(spark.createDataFrame(few, "items array<long>")).count() == 0


def test_product_estimates_lie_near_the_exact_numbers(spark, medium):
    _, exact = duckdb_rows(product_tables.PRODUCTS_SOLD_IN_PERIOD_SQL, medium)
    want = {(month, months): n for month, months, n in exact}
    found = {(r["lastMonth"], r["months"]): r["estimatedProducts"] for r in product_tables.products_sold_in_period(spark, medium).collect()}
    assert found.keys() == want.keys() and len(found) == 252
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in want.items())


def test_late_products_change_only_their_own_days(spark, workdir):
    path, schema = f"{workdir}/summaries", "day date, productId string"

    def add(rows):
        product_tables.add_daily_products(spark, path, spark.createDataFrame(rows, schema))

    def counts():
        rows = spark.read.parquet(path).select("day", F.hll_sketch_estimate("products").alias("n")).collect()
        return {(r["day"].month, r["day"].day): r["n"] for r in rows}

    add([(dt.date(2023, 1, 5), "a"), (dt.date(2023, 1, 6), "a"), (dt.date(2023, 2, 1), "b")])
    add([(dt.date(2023, 1, 5), "b"), (dt.date(2023, 1, 5), "a"), (dt.date(2023, 3, 1), "c")])
    once = counts()
    assert once == {(1, 5): 2, (1, 6): 1, (2, 1): 1, (3, 1): 1}
    add([(dt.date(2023, 1, 5), "b")])
    assert counts() == once
    asked = spark.createDataFrame([(1, dt.date(2023, 1, 1), dt.date(2023, 2, 28)), (2, dt.date(2022, 1, 1), dt.date(2022, 1, 2))],
                                  "id int, firstDay date, lastDay date")
    assert {r["id"]: r["estimatedProducts"] for r in product_tables.count_products(spark, path, asked).collect()} == {1: 2.0, 2: 0.0}


def test_table_by_product_is_joined_and_summed_without_a_shuffle(spark, small):
    product_tables.sales_table_by_product(spark, small)
    table = product_tables.sales_table_by_product(spark, small)
    sums = table.groupBy("productId").agg(F.sum("netSales"))
    both = table.hint("merge").join(table.select("productId", F.col("saleId").alias("other")), "productId")
    for df in (sums, both):
        df.collect()
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
