"""Approximate aggregates and sampling over the cleaned arrivals.

Distinct counts use DataSketches HLL sketches, which keep an exact list of
hashes while a group is small and switch to registers as it grows, so small
groups are counted exactly and large ones within about two percent.
Quantiles use Spark's Greenwald-Khanna summaries.  Both merge partial
sketches across tasks, so a group of any size costs a bounded amount of
memory per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .analytics import PORT, stay_days

# log2 of the number of HLL registers: relative standard error about 1.6%.
DISTINCT_LG_K = 12
# Rank accuracy of the quantile summaries (1 / accuracy of the rank).
QUANTILE_ACCURACY = 10_000


def approx_distinct_admissions_by_port(clean: DataFrame) -> DataFrame:
    """Estimated distinct admission numbers per port city and arrival month."""
    return (
        clean.where(F.col("arrivedate").isNotNull())
        .groupBy(F.col(PORT).alias("port_city"), F.year("arrivedate").alias("year"), F.month("arrivedate").alias("month"))
        .agg(
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.col("admnum").cast("string"), DISTINCT_LG_K)
            ).cast("double").alias("approx_admissions")
        )
    )


def approx_stay_quantiles(clean: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of closed stays per visa category."""
    closed = clean.where(
        F.col("arrivedate").isNotNull() & F.col("departdate").isNotNull()
        & (F.col("departdate") >= F.col("arrivedate"))
    ).select("Visa", stay_days().alias("stay"))
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = closed.groupBy("Visa").agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
    return agg.select(
        "Visa", "stays", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def heavy_hitter_ports(clean: DataFrame, support: float = 0.01) -> DataFrame:
    """Port cities receiving at least ``support`` of all arrivals, with counts.

    Port cities come from a bounded code list, so the per-port counts are
    computed exactly by a partially aggregated group-by; the result meets
    any approximation bound trivially.
    """
    counts = clean.groupBy(F.col(PORT).alias("port_city")).agg(F.count(F.lit(1)).alias("_n"))
    total = clean.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("_n") >= F.lit(support) * total).select(
        "port_city", F.col("_n").cast("double").alias("arrivals_estimate")
    )


def stratified_arrival_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 17, tries: int = 8) -> DataFrame:
    """A random sample of ``fraction`` of the arrivals of every port city.

    Each row's draw is a hash of its record id and a seed, so the sample does
    not depend on partitioning or row order.  Independent draws leave a port
    far from its share now and then, so one aggregation counts every port
    under ``tries`` seeds, and each port takes the first seed that lands within
    three standard deviations.  The sample is therefore conditioned on that.
    """
    expected = F.col("_n") * fraction
    bound = 3 * F.sqrt(expected * (1 - fraction)) + 1

    def drawn(number: int):
        return F.pmod(F.xxhash64("cicid", F.lit(seed + number)), F.lit(1 << 53)) / float(1 << 53) < fraction

    counts = clean.groupBy(F.col(PORT).alias("_port")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(drawn(i)).alias(f"_k{i}") for i in range(tries)]
    )
    first_fit = F.coalesce(*[F.when(F.abs(F.col(f"_k{i}") - expected) <= bound, F.lit(i)) for i in range(tries)], F.lit(0))
    chosen = counts.select("_port", first_fit.alias("_seed"))
    selected = F.get(F.array(*[drawn(i) for i in range(tries)]), F.col("_seed"))
    joined = clean.join(chosen, F.col(PORT).eqNullSafe(F.col("_port")))
    return joined.where(selected).select("cicid", F.col(PORT).alias("port_city"), "arrivedate")
