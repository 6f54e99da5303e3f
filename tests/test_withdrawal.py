"""Withdrawn loads: the restated segments, and what the stored tables hold afterwards."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from salescube.functions import SEGMENT
from salescube.plans import withdrawal
from salescube.sources import read_raw


def test_restated_segments_match_check_sql(spark, medium):
    assert assert_same_rows(withdrawal.load_withdrawal(spark, medium), withdrawal.LOAD_WITHDRAWAL_SQL, medium) > 0


def _report(spark, store):
    rows = withdrawal.read_yearly_report(spark, store).select(*SEGMENT, F.round("netSales", 2), "salesUnits").collect()
    return sorted(map(tuple, rows), key=repr)


def test_withdrawal_repeats_without_effect_and_can_be_undone(spark, small, workdir):
    period = withdrawal.FIRST_WITHDRAWN, withdrawal.FIRST_KEPT
    lines = read_raw(spark, small, "pos_sales")
    withdrawal.add_landed(lines, workdir)
    withdrawal.store_yearly_report(spark, small, workdir)
    before = _report(spark, workdir)
    assert withdrawal.withdraw_loads(spark, small, workdir, *period).count() > 0
    after = _report(spark, workdir)
    landed = spark.read.parquet(f"{workdir}/landed")
    withdrawn = spark.read.parquet(f"{workdir}/withdrawn")
    assert after != before and landed.count() + withdrawn.count() == lines.count()

    assert withdrawal.withdraw_loads(spark, small, workdir, *period).count() == 0
    assert _report(spark, workdir) == after and withdrawn.count() == lines.count() - landed.count()

    withdrawal.add_landed(withdrawn, workdir)
    withdrawal.store_yearly_report(spark, small, workdir)
    assert _report(spark, workdir) == before
