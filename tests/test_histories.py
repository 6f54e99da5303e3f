"""Returns matched to sales and previous prices, against plain loops and check SQL."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from compare import assert_same_rows
from salescube.operators import returns
from salescube.plans import histories


def plain_matches(lines):
    """Each return takes units from a queue of sales."""
    queues, found = defaultdict(list), []
    for day, is_return, sale, store, product, units in sorted((d, u < 0, s, st, p, u) for s, st, p, d, u in lines):
        queue = queues[store, product]
        if not is_return:
            queue.append([sale, day, units])
            continue
        left = -units
        while left and queue:
            taken = min(left, queue[0][2])
            found.append((sale, queue[0][0], store, product, taken, day - queue[0][1]))
            left, queue[0][2] = left - taken, queue[0][2] - taken
            if not queue[0][2]:
                queue.pop(0)
        if left:
            found.append((sale, None, store, product, left, None))
    return sorted(found, key=repr)


@pytest.mark.parametrize("span_days,span_units", [(28, 10_000), (3, 4), (1, 1)])
def test_matched_returns_equal_a_queue(spark, monkeypatch, span_days, span_units):
    monkeypatch.setattr(returns, "SPAN_DAYS", span_days)
    monkeypatch.setattr(returns, "SPAN_UNITS", span_units)
    rng = random.Random(4)
    lines = [(str(i), rng.randrange(3), f"p{rng.randrange(3)}", rng.randrange(60), rng.choice([1, 2, 3, 7, -1, -2, -4, -9]))
             for i in range(500)]
    table = spark.createDataFrame(lines, "saleId string, storeId int, productId string, dateId int, units long")
    found = sorted(map(tuple, returns.match_returns(table).collect()), key=repr)
    assert found == plain_matches(lines)
    assert sum(row[4] for row in found) == -sum(line[4] for line in lines if line[4] < 0)
    assert returns.match_returns(table.limit(0)).count() == 0


CASES = [
    (histories.returns_matched_to_sales, histories.RETURNS_MATCHED_TO_SALES_SQL),
    (histories.price_before_each_sale, histories.PRICE_BEFORE_EACH_SALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql(spark, medium, job, sql):
    assert assert_same_rows(job(spark, medium), sql, medium) > 0


def test_previous_prices_need_no_join_of_all_pairs(spark, small):
    plan = histories.price_before_each_sale(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("job", [histories.returns_matched_to_sales, histories.price_before_each_sale])
def test_versions_are_compared_without_unused_columns(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "sourceFile" in line]
