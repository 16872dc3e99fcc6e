"""Learned and derived views of the arrivals: risk scores, forecasts, clusters
and traveller segments.

Model fitting uses Spark ML estimators, which train with distributed
aggregations over the partitions (no sample is pulled to the driver).  The
fitted pipeline is saved so that later batches can be scored with the same
model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import NIL, parse_mmddyyyy
from .analytics import PORT

TRAIN_CUTOFF = dt.date(2017, 1, 1)


def stay_features(clean: DataFrame) -> DataFrame:
    """Model inputs from clean arrivals (no update, departure or match flag)."""
    stay = F.datediff("departdate", "arrivedate")
    admitted = F.datediff(parse_mmddyyyy("dtaddto"), F.col("arrivedate"))
    return clean.select(
        "cicid",
        "arrivedate",
        (F.col("entdepu") != NIL).cast("int").alias("label"),
        F.coalesce("Visa", F.lit(NIL)).alias("visa_cat"),
        F.coalesce("visatype", F.lit(NIL)).alias("visa_class"),
        (F.col("dtaddto") == "D/S").cast("double").alias("duration_of_status"),
        F.col("departdate").isNull().cast("double").alias("open_stay"),
        F.log1p(F.greatest(F.coalesce(stay, F.lit(0)), F.lit(0)).cast("double")).alias("log_stay"),
        F.log1p(F.greatest(F.coalesce(admitted, F.lit(0)), F.lit(0)).cast("double")).alias("log_admitted"),
        F.col("i94age").cast("double").alias("age"),
    )


def stay_pipeline() -> Pipeline:
    cats = ["visa_cat", "visa_class"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[*(f"{c}_vec" for c in cats), "duration_of_status", "open_stay", "log_stay", "log_admitted", "age"],
        outputCol="features",
        handleInvalid="keep",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_extended_stay_model(clean: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> PipelineModel:
    """Fit the extended-stay model on arrivals before ``cutoff``."""
    feats = stay_features(clean).where(F.col("arrivedate") < F.lit(cutoff))
    return stay_pipeline().fit(feats)


def score_extended_stay(model: PipelineModel, clean: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """``(cicid, label, score)`` for arrivals on or after ``cutoff``."""
    feats = stay_features(clean).where(F.col("arrivedate") >= F.lit(cutoff))
    scored = model.transform(feats)
    return scored.select("cicid", "label", vector_to_array("probability")[1].alias("score"))


def _month_index(c: str = "arrivedate"):
    return F.year(c) * 12 + F.month(c) - 1


def arrival_volume_forecast(clean: DataFrame) -> DataFrame:
    """Next month's arrivals per port city from the trend and season of its whole history.

    Each port's months are fitted by least squares, months without arrivals
    counting as zero.  The forecast starts from the port's mean in earlier
    years' months of the same name and follows the trend from there; a history
    without such a month gives the trend alone.  It is never below zero.  Zero months add nothing to
    the sums of y and x*y, and the sums over x are the same for every port,
    so the fit needs only the months that have arrivals.
    """
    dated = clean.where(F.col("arrivedate").isNotNull()).withColumn("_m", _month_index())
    bounds = dated.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi")).first()
    if bounds["hi"] is None:
        return clean.sparkSession.createDataFrame(
            [], "port_city string, forecast_year int, forecast_month int, history_months int, "
            "last_month_arrivals bigint, monthly_mean double, forecast_arrivals double"
        )
    last = int(bounds["hi"])
    nxt = last + 1
    xs = list(range(int(bounds["lo"]), last + 1))
    season = [x for x in xs if (nxt - x) % 12 == 0]
    w, sx, sxx = len(xs), float(sum(xs)), float(sum(x * x for x in xs))
    ports = dated.select(F.col(PORT).alias("port_city")).distinct()
    monthly = (
        dated.groupBy(F.col(PORT).alias("port_city"), "_m")
        .agg(F.count(F.lit(1)).cast("double").alias("y"))
    )
    sums = monthly.groupBy("port_city").agg(
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("_m")).alias("sxy"),
        F.sum(F.when(F.col("_m") == last, F.col("y"))).alias("last_y"),
        F.sum(F.when((F.lit(nxt) - F.col("_m")) % 12 == 0, F.col("y"))).alias("season_y"),
    )
    fit = ports.join(sums, "port_city", "left").fillna(0.0, ["sy", "sxy", "last_y", "season_y"])
    denom = w * sxx - sx * sx
    slope = (F.lit(w) * F.col("sxy") - F.lit(sx) * F.col("sy")) / denom if denom else F.lit(0.0)
    intercept = (F.col("sy") - slope * sx) / w
    forecast = intercept + slope * nxt
    if season:
        forecast = F.col("season_y") / len(season) + slope * (nxt - sum(season) / len(season))
    return fit.select(
        "port_city",
        F.lit(nxt // 12).cast("int").alias("forecast_year"),
        F.lit(nxt % 12 + 1).cast("int").alias("forecast_month"),
        F.lit(w).cast("int").alias("history_months"),
        F.col("last_y").cast("bigint").alias("last_month_arrivals"),
        (F.col("sy") / w).alias("monthly_mean"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_arrivals"),
    )


def climate_clusters(profiles: DataFrame, most: int = 8, seed: int = 7) -> DataFrame:
    """Cluster states by the shape of their monthly temperature profile.

    ``profiles`` holds one 12-value profile per state, centred on the
    state's mean, so states group by seasonal shape rather than by warmth.
    Of 2 to ``most`` clusters the number with the best silhouette is taken;
    fewer than three different profiles form one cluster.
    """
    data = profiles.withColumn("features", array_to_vector("profile"))
    different = data.select("profile").distinct().count()
    best, out = -2.0, data.withColumn("cluster", F.lit(0))
    for k in range(2, min(most, different - 1) + 1):
        model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
        clustered = model.transform(data)
        silhouette = ClusteringEvaluator(predictionCol="cluster").evaluate(clustered)
        if silhouette > best:
            best, out = silhouette, clustered
    amplitude = F.array_max("profile") - F.array_min("profile")
    return out.select(
        "state", F.col("cluster").cast("int"), "mean_temperature", amplitude.alias("seasonal_range"),
        F.array_position("profile", F.array_max("profile")).cast("int").alias("warmest_month"),
    )


AGE_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 54, "35-54"), (55, 200, "55+")]


def traveller_segments(clean: DataFrame) -> DataFrame:
    """Traveller groups by age band, stay band, visa category and citizenship.

    Each segment reports its arrivals, share of all arrivals, mean age and
    mean length of closed stays.
    """
    age = F.col("i94age")
    age_band = F.lit("unknown")
    for lo, hi, name in reversed(AGE_BANDS):
        age_band = F.when((age >= lo) & (age <= hi), F.lit(name)).otherwise(age_band)
    stay = F.datediff("departdate", "arrivedate")
    stay_band = (
        F.when(F.col("arrivedate").isNull(), "unknown")
        .when(F.col("departdate").isNull(), "open")
        .when(stay < 0, "reversed")
        .when(stay <= 7, "up to a week")
        .when(stay <= 30, "up to a month")
        .when(stay <= 180, "up to six months")
        .otherwise("longer")
    )
    rows = clean.select(
        age_band.alias("age_band"), stay_band.alias("stay_band"), "Visa",
        F.col("i94citizenship").alias("origin"), "i94age", stay.alias("_stay"),
    )
    seg = rows.groupBy("age_band", "stay_band", "Visa", "origin").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg("i94age").alias("mean_age"),
        F.avg(F.when(F.col("_stay") >= 0, F.col("_stay"))).alias("mean_stay_days"),
    )
    total = clean.select(F.count(F.lit(1))).scalar()
    return seg.withColumn("share", F.col("arrivals") / total)
