"""Sketch answers stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftwise.functions import is_finite
from shiftwise.plans import analysis
from shiftwise.sources import read_table


def _joined(spark, data_dir):
    staff = read_table(spark, data_dir, "staff").select("staff_id", "site")
    return read_table(spark, data_dir, "shifts").join(staff, "staff_id")


def test_distinct_estimates_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact = _joined(spark, data_dir).groupBy("site").agg(F.count_distinct("staff_id").alias("exact"))
    est = analysis.approx_distinct_staff_per_site(spark, data_dir).withColumnRenamed("site", "est_site")
    both = exact.join(est, F.col("site").eqNullSafe(F.col("est_site"))).select("exact", "staff_estimate")
    rows = both.collect()
    assert rows and len(rows) == exact.count()
    assert all(abs(r.staff_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_quartiles_are_values_within_one_percent_rank(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    vals = _joined(spark, data_dir).where(is_finite(F.col("hours"))).select("site", "hours")
    quart = analysis.approx_hours_quantiles_by_site(spark, data_dir)
    sizes = vals.groupBy("site").agg(F.count(F.lit(1)).alias("n"))
    # Rank interval [first, last] that each value occupies in its site's sorted hours.
    w = Window.partitionBy("site").orderBy("hours")
    ranks = vals.withColumn("r", F.row_number().over(w)).groupBy("site", "hours").agg(
        F.min("r").alias("lo"), F.max("r").alias("hi"))
    for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        chk = (
            quart.select("site", F.col(col).alias("hours"))
            .join(ranks, ["site", "hours"], "left")
            .join(sizes, "site")
            .withColumn("target", F.col("n") * q)
            .withColumn("gap", F.greatest(F.col("lo") - F.col("target"), F.col("target") - F.col("hi"), F.lit(0.0)))
        )
        assert chk.where(F.col("lo").isNull()).count() == 0
        assert chk.where(F.col("gap") > 0.01 * F.col("n") + 1).count() == 0
