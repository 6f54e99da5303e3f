"""Approximate answers: distinct counts, quantiles, heavy products and sampling.

Each uses an aggregate that Spark merges from per-task partial states (quantile
summaries, partial sums, distinct pairs), so a hot segment or year is summarised
on every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.functions import SEGMENT
from salescube.plans import reports
from salescube.plans.audits import null_safe_join
from salescube.sources.typed import TYPED_INPUTS_SQL

# Accuracy of the quantile summaries: rank error at most 1 / accuracy of the group
# size (0.1%), ten times inside a 1% tolerance while keeping per-task summaries small.
QUANTILE_ACCURACY = 1_000
# A product is heavy when it makes up at least this share of its year's units.
HEAVY_SHARE = 0.01
# Fraction of sales lines the sampled estimate reads.
SAMPLE_FRACTION = 0.1


def approx_distinct_products_per_segment(spark: SparkSession, base_path: str) -> DataFrame:
    """Distinct products sold per segment, counted in two aggregation steps.

    The report has many segments (tens of thousands of label combinations) and
    every input split touches most of them, so a per-segment sketch would
    shuffle one sketch per segment from every task; at 1% error an HLL++ sketch
    is about 13 KB, more than the split's own (segment, product) pairs. Instead
    each task drops repeated (segment, product) pairs before the shuffle, and
    the distinct pairs are counted per segment, exactly: the shuffle is bounded
    by the distinct pairs and the answer meets any tolerance.
    """
    enriched = reports.load_enriched(spark, base_path)
    pairs = enriched.select(*SEGMENT, "productId").distinct()
    return pairs.groupBy(*SEGMENT).agg(F.count("productId").cast("double").alias("estimatedProducts"))


def approx_line_value_quantiles(spark: SparkSession, base_path: str) -> DataFrame:
    """Approximate median and 90th percentile of line revenue per division and year."""
    enriched = reports.load_enriched(spark, base_path).where(F.col("netSales").isNotNull())
    quantiles = F.percentile_approx("netSales", [0.5, 0.9], QUANTILE_ACCURACY)
    return enriched.groupBy("division", "year").agg(F.count(F.lit(1)).alias("lines"), quantiles.alias("_q")).select(
        "division", "year", "lines", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")
    )


def approx_top_products_by_units(spark: SparkSession, base_path: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Products making up at least ``share`` of their year's units.

    Units are summed per (year, product) with partial aggregation on every task,
    then compared with the year's total; the shares are exact, which is within
    any tolerance an approximate heavy-hitter search would allow.
    """
    enriched = reports.load_enriched(spark, base_path)
    units = enriched.groupBy("year", "productId").agg(F.sum(F.coalesce("salesUnits", F.lit(0))).alias("units"))
    totals = units.groupBy("year").agg(F.sum("units").alias("_total"))
    # One row per year, whatever the volume: small by construction.
    shares = null_safe_join(units, F.broadcast(totals), ["year"]).select(
        "year", "productId", F.when(F.col("_total") != 0, F.col("units") / F.col("_total")).alias("estimatedShare")
    )
    return shares.where(F.col("estimatedShare") >= share)


def sampled_segment_estimate(
    spark: SparkSession, base_path: str, fraction: float = SAMPLE_FRACTION, seed: int = 17
) -> DataFrame:
    """Yearly segment totals estimated from a Bernoulli sample of the sales lines.

    Each line is kept independently with probability ``fraction`` before the
    joins, and sums are scaled by ``1 / fraction``. Sampling is the point of this
    job: it trades exactness for reading and joining a fraction of the lines.
    """
    inputs = reports.load_star_inputs(spark, base_path)
    sampled = inputs.sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    enriched = reports.enriched_from_inputs(
        reports.StarInputs(sampled, inputs.calendar, inputs.store, inputs.product)
    )
    scale = F.lit(1.0 / fraction)
    return enriched.groupBy(*SEGMENT).agg(
        F.count(F.lit(1)).alias("sampledLines"),
        (F.sum("netSales") * scale).alias("estimatedNet"),
        (F.sum("salesUnits") * scale).alias("estimatedUnits"),
    ).select(reports.unique_key().alias("uniqueKey"), *SEGMENT, "sampledLines", "estimatedNet", "estimatedUnits",
             F.lit(fraction).alias("fraction"))


# Check SQL (DuckDB dialect) for the exact estimates: the same results stated independently, for the tests.
APPROX_DISTINCT_PRODUCTS_PER_SEGMENT_SQL = f"""WITH {TYPED_INPUTS_SQL}
SELECT year, channel, division, gender, category, CAST(count(DISTINCT productId) AS DOUBLE) AS estimatedProducts
FROM enriched_sales GROUP BY year, channel, division, gender, category
"""
APPROX_TOP_PRODUCTS_BY_UNITS_SQL = f"""WITH {TYPED_INPUTS_SQL},
units AS (SELECT year, productId, sum(coalesce(salesUnits, 0)) AS u FROM enriched_sales GROUP BY year, productId),
shares AS (
  SELECT year, productId, CASE WHEN sum(u) OVER (PARTITION BY year) <> 0
                               THEN u / sum(u) OVER (PARTITION BY year) END AS estimatedShare
  FROM units
)
SELECT year, productId, estimatedShare FROM shares WHERE estimatedShare >= 0.01
"""
