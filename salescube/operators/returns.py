"""Matching of returned units to the sales they came from, oldest first.

Units of one store and product are numbered in the order in which they sold. Returns
give units back in the same order, so the n-th unit that comes back is the n-th that was
sold, and a return meets the sales whose numbers its own units share. Both numberings are
running totals, and the overlaps follow from putting their ends in one order; no return is
compared with all sales.

A best seller of a large store has too many lines for one task. Running totals are therefore
taken within short spans, and the few sums of the spans are carried from one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["storeId", "productId"]
# Days whose lines are numbered in one task, and units whose overlaps are found in one task.
SPAN_DAYS = 28
SPAN_UNITS = 10_000


def numbered_units(lines: DataFrame) -> DataFrame:
    """Each line with the number of the last unit it sells or gives back, and its unmatched units.

    ``lines`` has saleId, storeId, productId, dateId and units: above 0 for a sale, below 0
    for a return. Within a day sales come first, then saleId decides. A return finds at most
    the units sold before it that are not back yet; ``unmatched`` holds the rest.
    """
    span = lines.withColumn("span", F.expr(f"dateId div {SPAN_DAYS}"))
    order = Window.partitionBy(*SERIES, "span").orderBy("dateId", F.col("units") < 0, "saleId")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Returns can exceed earlier sales. The largest excess so far is what stays unmatched.
    totals = (
        span.withColumn("sold", F.sum(F.greatest("units", F.lit(0))).over(so_far))
        .withColumn("back", F.sum(F.greatest(-F.col("units"), F.lit(0))).over(so_far))
        .withColumn("excess", F.max(F.col("back") - F.col("sold")).over(so_far))
        .withColumn("excess_before", F.max(F.col("back") - F.col("sold")).over(before))
    )
    earlier = Window.partitionBy(*SERIES).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        totals.groupBy(*SERIES, "span").agg(*[F.max(c).alias(c) for c in ("sold", "back", "excess")])
        .withColumn("sold_0", F.coalesce(F.sum("sold").over(earlier), F.lit(0)))
        .withColumn("back_0", F.coalesce(F.sum("back").over(earlier), F.lit(0)))
        .withColumn("excess_0", F.greatest(F.lit(0), F.max(F.col("back_0") - F.col("sold_0") + F.col("excess")).over(earlier)))
        .select(*SERIES, "span", "sold_0", "back_0", "excess_0")
    )
    start = F.col("back_0") - F.col("sold_0")
    lost, lost_before = (F.greatest("excess_0", start + F.col(c)) for c in ("excess", "excess_before"))
    is_sale = F.col("units") > 0
    return totals.join(carried, [*SERIES, "span"]).select(
        "saleId", *SERIES, "dateId", "units",
        F.when(is_sale, F.col("sold_0") + F.col("sold")).otherwise(F.col("back_0") + F.col("back") - lost).alias("last"),
        F.when(is_sale, 0).otherwise(lost - lost_before).alias("unmatched"),
    )


def _overlaps(numbered: DataFrame) -> DataFrame:
    """Units between two neighbouring ends of sales or returns, with the sale and return they belong to."""
    line = F.struct("saleId", "dateId")
    ends = numbered.where((F.col("units") > 0) | (F.col("unmatched") < -F.col("units"))).groupBy(
        *SERIES, F.expr(f"last div {SPAN_UNITS}").alias("span"), "last"
    ).agg(F.max(F.when(F.col("units") > 0, line)).alias("sale"), F.max(F.when(F.col("units") < 0, line)).alias("back"))
    # From the highest number down, the latest end met is the one that a unit belongs to.
    order = Window.partitionBy(*SERIES, "span").orderBy(F.desc("last"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = ends.select(
        *SERIES, "span", "last", F.lead("last").over(order).alias("previous"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("sale", "back")])
    spans = Window.partitionBy(*SERIES).orderBy(F.desc("span"))
    higher = spans.rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.groupBy(*SERIES, "span").agg(
        F.max("last").alias("top"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("last"))).alias(c) for c in ("sale", "back")],
    ).select(
        *SERIES, "span", F.lead("top").over(spans).alias("previous_span"),
        *[F.last(c, ignorenulls=True).over(higher).alias(f"next_{c}") for c in ("sale", "back")])
    first = F.coalesce("previous", "previous_span", F.lit(0))
    return owned.join(carried, [*SERIES, "span"]).select(
        *SERIES, (F.col("last") - first).alias("units"),
        F.coalesce("sale", "next_sale").alias("sale"), F.coalesce("back", "next_back").alias("back"))


def match_returns(lines: DataFrame) -> DataFrame:
    """One row per return and sale that meet, and one for the units of a return that meet none.

    Takes the lines of :func:`numbered_units`; sale ids are unique. Returned units are
    never lost: those of all rows of a return add up to its own. A store's product without
    returns gives no rows, so its lines are left out before any are numbered.
    """
    returned = lines.where("units < 0").select(*SERIES).distinct()
    numbered = numbered_units(lines.join(returned, SERIES, "left_semi"))
    matched = _overlaps(numbered).where("back IS NOT NULL").select(
        F.col("back.saleId").alias("returnId"), F.col("sale.saleId").alias("soldId"), *SERIES, "units",
        (F.col("back.dateId") - F.col("sale.dateId")).alias("daysKept"))
    rest = numbered.where("unmatched > 0").select(
        F.col("saleId").alias("returnId"), F.lit(None).cast("string").alias("soldId"), *SERIES,
        F.col("unmatched").alias("units"), F.lit(None).cast("int").alias("daysKept"))
    return matched.union(rest)
