"""Statistical baselines and learned models over equipment readings.

Iterative jobs aggregate on the executors and bring back only a handful of
numbers per round (one row per sensor type or cluster); the readings
themselves never reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.rules import EQUIPMENT_NORMAL_RANGES
from ..operators.order_stats import exact_quantiles
from ..session import stored
from . import base

SENSORS = list(EQUIPMENT_NORMAL_RANGES)
CUT = 1e15


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return base.equipment_readings(base.messages(spark, folder))


def trimmed_baseline(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Fleet mean and spread per sensor type after k-sigma trimming, repeated until it removes nothing."""
    v = (_valid(spark, folder).where(F.abs("val") <= CUT)
         .select(F.col("sensor_lc").alias("sensor_type"), "val"))
    v = v.persist()
    n_start = {r[0]: r[1] for r in v.groupBy("sensor_type").count().collect()}
    bounds = {s: None for s in n_start}  # sensor -> (mean, std, least, greatest) of the values still there
    state = {s: None for s in n_start}  # sensor -> (n, mean, std, rounds) of last round
    active, rnd = list(n_start), 0
    while active:
        rnd += 1
        cond = None
        for s in active:
            c = F.col("sensor_type") == s
            if bounds[s]:
                m, sd, least, greatest = bounds[s]
                c = c & F.col("val").between(least, greatest) & (F.abs(F.col("val") - F.lit(m)) <= F.lit(k) * F.lit(sd))
            cond = c if cond is None else cond | c
        stats = (v.where(cond).groupBy("sensor_type")
                 .agg(F.count("*").alias("n"), F.avg("val").alias("m"), F.stddev_pop("val").alias("s"),
                      F.min("val").alias("least"), F.max("val").alias("greatest"))
                 .collect())
        active = []
        for r in stats:
            s = r["sensor_type"]
            prev = state[s]
            if prev is not None and prev[0] == r["n"]:
                continue  # the previous round removed nothing
            state[s] = (r["n"], r["m"], r["s"], rnd)
            # The next round keeps |v - m| <= k s.
            bounds[s] = (r["m"], r["s"], r["least"], r["greatest"])
            active.append(s)
    v.unpersist()
    rows = [(s, st[1], st[2], int(n_start[s]), int(st[0]), int(st[3])) for s, st in state.items() if st]
    schema = "sensor_type string, mean double, stddev double, n_start bigint, n_kept bigint, rounds int"
    return spark.createDataFrame(rows, schema)


def equipment_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid reading per equipment for each of the six sensor types."""
    r = _valid(spark, folder).where(F.abs("val") <= CUT)
    wide = (r.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"))
            .pivot("sensor_lc", SENSORS).agg(F.avg("val")))
    return wide.dropna(subset=SENSORS)


def kmeans_equipment_profiles(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster equipment by standardized mean readings with k-means.

    MLlib's k-means gives the start; Lloyd steps then run to a fixed point so
    every key is nearest to its own cluster's mean."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    feats = equipment_features(spark, folder).persist()
    stats = feats.agg(*[F.avg(s).alias(f"m_{s}") for s in SENSORS],
                      *[F.stddev_pop(s).alias(f"s_{s}") for s in SENSORS]).first()
    z = feats
    for s in SENSORS:
        sd = stats[f"s_{s}"] or 1.0
        z = z.withColumn(f"z_{s}", (F.col(s) - F.lit(stats[f"m_{s}"])) / F.lit(sd if sd > 0 else 1.0))
    zc = [f"z_{s}" for s in SENSORS]
    vec = VectorAssembler(inputCols=zc, outputCol="features").transform(z)
    # Equal profiles can't be told apart, so there are no more clusters than different ones.
    kk = min(k, feats.select(*SENSORS).distinct().limit(k).count())
    if kk < 2:
        return feats.select("zone_id", "equip_id", F.lit(0).alias("cluster"), *SENSORS)
    model = KMeans(k=kk, seed=seed, maxIter=100, tol=0.0).fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(z, zc, centers)
    while True:
        new_centers = {r["cluster"]: [r[c] for c in zc] for r in
                       assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zc]).collect()}
        centers2 = [new_centers.get(i, centers[i]) for i in range(len(centers))]
        reassigned = _assign(z, zc, centers2).persist()
        # A key moves only to a cluster that is nearer by more than rounding errors, so the steps come to an end.
        old, new = F.col("distances")[F.col("_old")], F.col("distances")[F.col("cluster")]
        changed = reassigned.join(assigned.select("zone_id", "equip_id", F.col("cluster").alias("_old")),
                                  on=["zone_id", "equip_id"]).where(old - new > 1e-12 * (1 + old)).count()
        if changed == 0:
            reassigned.unpersist()
            break
        assigned.unpersist()
        assigned, centers = reassigned, centers2
    return assigned.select("zone_id", "equip_id", F.col("cluster").cast("int"), *SENSORS)


def _assign(z: DataFrame, zc: list[str], centers: list[list[float]]) -> DataFrame:
    dists = [sum((F.col(c) - F.lit(ctr[j])) ** 2 for j, c in enumerate(zc)) for ctr in centers]
    best = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("i")) for i, d in enumerate(dists)])
    return z.withColumn("cluster", F.array_min(best)["i"]).withColumn("distances", F.array(*dists))


def learned_normal_ranges(spark: SparkSession, folder: str, train_days: int = 7, min_n: int = 20) -> DataFrame:
    """Per equipment sensor, the 1st-99th percentile range of its first week, and
    how many later readings fall outside it."""
    r = _valid(spark, folder).select(
        F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
        F.col("sensor_lc").alias("sensor_type"), "arrival_ts", "val", "faulty")
    t0_us = base.shard_records(spark, folder).agg(F.min(F.unix_micros("arrival_ts"))).first()[0] or 0
    cut = F.lit(t0_us + train_days * 86400 * 1_000_000).cast("long")
    train = r.where(F.unix_micros("arrival_ts") < cut)
    test = r.where(F.unix_micros("arrival_ts") >= cut)
    keys = ["zone_id", "equip_id", "sensor_type"]
    q = exact_quantiles(train, keys, "val", {"lo": 0.01, "hi": 0.99}).where(F.col("n") >= min_n)
    t = test.join(q.select(*keys, "lo", "hi"), on=keys).groupBy(*keys).agg(
        F.count("*").alias("test_n"),
        F.count(F.when((F.col("val") < F.col("lo")) | (F.col("val") > F.col("hi")), 1)).alias("test_outside"),
        F.count(F.when(F.col("faulty") == 1, 1)).alias("rule_faults"))
    return q.join(t, on=keys, how="left").select(
        *keys, F.col("n").alias("train_n"), "lo", "hi",
        F.coalesce("test_n", F.lit(0)).alias("test_n"), F.coalesce("test_outside", F.lit(0)).alias("test_outside"),
        F.coalesce("rule_faults", F.lit(0)).alias("rule_faults"))


def _hourly_profile(r: DataFrame) -> DataFrame:
    """Per equipment and event hour: mean of each sensor type (wide)."""
    return (r.withColumn("hour_start", F.date_trunc("hour", "event_ts"))
            .groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), "hour_start")
            .pivot("sensor_lc", SENSORS).agg(F.avg("val")))


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How unusual each equipment reading is given the same equipment's other
    sensors in the same hour.

    For every sensor type a linear model learned on all equipment-hours
    predicts its standardized value from the other five sensors' standardized
    hourly means; the score is the absolute residual of a reading in units of
    that model's residual spread.  No labels are used."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    r = stored(_valid(spark, folder).where(F.abs("val") <= CUT)
               .select("shard_id", "sequence_number", "zone_key", "equip_key", "sensor_lc", "event_ts", "val"), "anomaly_readings")
    prof = _hourly_profile(r).persist()
    st = prof.agg(*[F.avg(s).alias(f"m_{s}") for s in SENSORS], *[F.stddev_pop(s).alias(f"s_{s}") for s in SENSORS]).first()

    def z(c, s):
        sd = st[f"s_{s}"] or 1.0
        return (c - F.lit(st[f"m_{s}"] or 0.0)) / F.lit(sd if sd > 0 else 1.0)
    zp = prof.select("zone_id", "equip_id", "hour_start",
                     *[F.coalesce(z(F.col(s), s), F.lit(0.0)).alias(f"z_{s}") for s in SENSORS])
    readings = r.select("shard_id", "sequence_number", F.col("zone_key").alias("zone_id"),
                        F.col("equip_key").alias("equip_id"), F.col("sensor_lc").alias("sensor_type"),
                        "event_ts", "val", F.date_trunc("hour", "event_ts").alias("hour_start"))
    joined = readings.join(zp, on=["zone_id", "equip_id", "hour_start"])
    scored = F.lit(None)
    for s in SENSORS:
        others = [f"z_{o}" for o in SENSORS if o != s]
        train = VectorAssembler(inputCols=others, outputCol="features").transform(
            zp.where(F.col(f"z_{s}") != 0.0).withColumn("label", F.col(f"z_{s}")))
        pred, spread = F.lit(0.0), 1.0  # too little to learn from: the sensor's own mean and spread
        if train.limit(2).count() == 2:
            model = LinearRegression(regParam=0.01, maxIter=50).fit(train)
            spread = model.summary.rootMeanSquaredError or 1.0
            coef = [float(c) for c in model.coefficients]
            pred = F.lit(float(model.intercept)) + sum(F.col(o) * F.lit(c) for o, c in zip(others, coef))
        sd = st[f"s_{s}"] or 1.0
        sd = sd if sd > 0 else 1.0
        expected = pred * F.lit(sd) + F.lit(st[f"m_{s}"] or 0.0)
        score = F.abs(z(F.col("val"), s) - pred) / F.lit(spread if spread > 0 else 1.0)
        scored = F.when(F.col("sensor_type") == s, F.struct(expected.alias("expected"), score.alias("score"))).otherwise(scored)
    return joined.where(F.col("sensor_type").isin(SENSORS)).select(
        "shard_id", "sequence_number", "zone_id", "equip_id", "sensor_type", "event_ts", "val",
        scored["expected"].alias("expected"), scored["score"].alias("score"))


def reading_forecast(spark: SparkSession, folder: str, lags: int = 3) -> DataFrame:
    """Next-hour mean reading per equipment sensor from its hourly history.

    A linear autoregressive model per sensor type (previous ``lags`` hourly
    means and the hour of day) is fit on all equipment; each key's last hours
    give the forecast for the hour after its last observed one."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    r = _valid(spark, folder).where(F.abs("val") <= CUT)
    keys = ["zone_id", "equip_id", "sensor_type"]
    h = (r.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"),
                   F.col("sensor_lc").alias("sensor_type"), F.date_trunc("hour", "event_ts").alias("hour_start"))
         .agg(F.avg("val").alias("mean_val")))
    w = Window.partitionBy(*keys).orderBy("hour_start")
    for i in range(1, lags + 1):
        h = h.withColumn(f"lag{i}", F.lag("mean_val", i).over(w))
    h = h.withColumn("hod", F.hour("hour_start").cast("double")).persist()
    feats = [f"lag{i}" for i in range(1, lags + 1)] + ["hod"]
    nxt = (h.withColumn("_rn", F.row_number().over(w.orderBy(F.col("hour_start").desc()))).where("_rn = 1")
           .select(*keys, (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
                   F.col("mean_val").alias("lag1"), F.col("lag1").alias("lag2"), F.col("lag2").alias("lag3"),
                   F.hour(F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).cast("double").alias("hod"),
                   F.col("mean_val").alias("last_mean")))
    outs = []
    for s in SENSORS:
        train = h.where((F.col("sensor_type") == s) & F.col(f"lag{lags}").isNotNull())
        pred = F.col("last_mean")  # too little to learn from: the last hour goes on
        if train.limit(lags + 2).count() == lags + 2:
            model = LinearRegression(featuresCol="features", labelCol="mean_val", regParam=0.01).fit(
                VectorAssembler(inputCols=feats, outputCol="features").transform(train))
            coef = [float(c) for c in model.coefficients]
            pred = F.lit(float(model.intercept)) + sum(F.coalesce(F.col(f), F.col("last_mean")) * F.lit(c)
                                                       for f, c in zip(feats, coef))
        outs.append(nxt.where(F.col("sensor_type") == s).select(
            *keys, "forecast_hour", "last_mean", pred.alias("forecast")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def predict_next_hour_faults(spark: SparkSession, folder: str, history_hours: int = 3) -> DataFrame:
    """Probability that an equipment reports a faulty reading in the next arrival
    hour, from its readings in the previous hours.

    A logistic regression is trained on the earlier half of the hours and
    scored on all; ``split`` tells which rows were held out."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.feature import VectorAssembler
    e = base.equipment(base.messages(spark, folder))
    keys = ["zone_id", "equip_id"]
    h = (e.groupBy(F.col("zone_key").alias("zone_id"), F.col("equip_key").alias("equip_id"), "window_start")
         .agg(F.count("*").alias("readings"), F.count(F.when(F.col("faulty") == 1, 1)).alias("faults"),
              F.count("label_error").alias("errors")))
    w = Window.partitionBy(*keys).orderBy("window_start")
    feats = []
    for i in range(1, history_hours + 1):
        for c in ("readings", "faults", "errors"):
            h = h.withColumn(f"{c}_{i}", F.coalesce(F.lag(c, i - 1).over(w), F.lit(0)).cast("double"))
            feats.append(f"{c}_{i}")
    nxt_start = F.lead("window_start").over(w)
    h = stored(h.withColumn("_next_start", nxt_start).withColumn("_next_faults", F.lead("faults").over(w)), "fault_history")
    mid_us, last_us = h.agg(F.percentile_approx(F.unix_micros("window_start"), 0.5), F.max(F.unix_micros("window_start"))).first()
    # What follows the newest hour of all is not known yet; an equipment that is silent before it reports no faults.
    label = (F.when(F.unix_micros("window_start") == F.lit(last_us), F.lit(None).cast("double"))
             .when((F.unix_seconds("_next_start") - F.unix_seconds("window_start")) == 3600, (F.col("_next_faults") > 0).cast("double"))
             .otherwise(F.lit(0.0)))
    h = h.withColumn("label", label).withColumn("hod", F.hour("window_start").cast("double"))
    feats.append("hod")
    h = h.withColumn("split", F.when(F.unix_micros("window_start") <= F.lit(mid_us), "train").otherwise("test"))
    data = VectorAssembler(inputCols=feats, outputCol="features").transform(h)
    train = data.where((F.col("split") == "train") & F.col("label").isNotNull())
    chance, out = F.lit(0.0), data  # nothing to learn from yet
    if not train.isEmpty():
        out = LogisticRegression(maxIter=50, regParam=0.01).fit(train).transform(data)
        # With a single outcome in the training hours there is no second class.
        chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return out.select(*keys, F.col("window_start").alias("hour_start"), "split", chance.alias("fault_probability"),
                      F.col("label").cast("int").alias("faulty_next_hour"))
