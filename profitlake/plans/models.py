"""Learned and statistical views of customers, items and lines.

Features are built with grouped aggregates over daily per-customer totals,
never over pairs of rows, and fitted with Spark MLlib estimators, which
train distributed over the feature DataFrame.  Trailing windows for many
cutoff dates are produced by fanning each daily row out to the few cutoffs
whose window contains it, so the work grows with the data, not with
cutoffs x customers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from profitlake.functions.joins import broadcast_if_small
from profitlake.operators.keys import numbered
from profitlake.plans.star import dated_lines, to_date
from profitlake.session import ensure_checkpoint_dir

FEATURES = ["recency", "tenure", "lines_180", "days_180", "sales_180", "lines_60",
            "sales_60", "lines_30", "mean_gap", "days_90", "days_60", "days_30", "overdue",
            "sales_trend", "recent_share"]


def daily_customer_sales(fact, dim_date) -> DataFrame:
    """(customer_id, full_date, lines, sales) over all history."""
    return (dated_lines(fact, dim_date, ["customer_id", "sales_amount"])
            .groupBy("customer_id", "full_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("sales_amount").cast("double").alias("sales")))


def _fan_out(daily: DataFrame, first_cut: dt.date, last_cut: dt.date,
             before: int, after: int) -> DataFrame:
    """Pair each daily row with every month-end cutoff c in [first_cut, last_cut]
    with c - before < date <= c + after.

    The cutoffs of a row are generated from its own date (a short sequence
    of month ends), so each row is expanded only into the cutoffs it
    belongs to; no join against the cutoff list is needed.
    """
    d = F.col("full_date")
    months = F.sequence(F.trunc(F.date_sub(d, after), "month"),
                        F.trunc(F.date_add(d, before), "month"), F.expr("INTERVAL 1 MONTH"))
    fanned = daily.withColumn("cutoff", F.explode(F.transform(months, lambda m: F.last_day(m))))
    c = F.col("cutoff")
    return fanned.where((d > F.date_sub(c, before)) & (d <= F.date_add(c, after))
                        & c.between(F.lit(first_cut), F.lit(last_cut)))


def customer_features(daily: DataFrame, first_cut: dt.date, last_cut: dt.date,
                      window: int = 180) -> DataFrame:
    """Behaviour features per (customer, month-end cutoff).

    Customers qualify with a line from ``window`` days before the cutoff
    through the cutoff, both days included.
    """
    first = daily.groupBy("customer_id").agg(F.min("full_date").alias("first_date"))
    rows = _fan_out(daily, first_cut, last_cut, window + 1, 0)
    age = F.datediff("cutoff", "full_date")
    feats = rows.groupBy("customer_id", "cutoff").agg(
        F.max("full_date").alias("last_date"), F.min("full_date").alias("window_first"),
        F.sum("lines").alias("lines_180"), F.count(F.lit(1)).alias("days_180"),
        F.sum("sales").alias("sales_180"),
        F.sum(F.when(age < 60, F.col("lines")).otherwise(0)).alias("lines_60"),
        F.sum(F.when(age < 60, F.col("sales")).otherwise(0.0)).alias("sales_60"),
        F.sum(F.when(age < 30, F.col("lines")).otherwise(0)).alias("lines_30"),
        F.count_if(age < 90).alias("days_90"), F.count_if(age < 60).alias("days_60"),
        F.count_if(age < 30).alias("days_30"),
        F.max(F.when(age >= 90, F.col("full_date"))).alias("last_before_90"))
    gap = (F.datediff("last_date", "window_first")
           / F.greatest(F.col("days_180") - 1, F.lit(1))).cast("double")
    return (feats.join(first, "customer_id")
            .select("customer_id", "cutoff",
                    F.datediff("cutoff", "last_date").cast("double").alias("recency"),
                    F.datediff("cutoff", "first_date").cast("double").alias("tenure"),
                    F.col("lines_180").cast("double"), F.col("days_180").cast("double"),
                    F.coalesce("sales_180", F.lit(0.0)).alias("sales_180"),
                    F.col("lines_60").cast("double"),
                    F.coalesce("sales_60", F.lit(0.0)).alias("sales_60"),
                    F.col("lines_30").cast("double"), gap.alias("mean_gap"),
                    F.col("days_90").cast("double"), F.col("days_60").cast("double"),
                    F.col("days_30").cast("double"),
                    (F.datediff("cutoff", "last_date") / F.greatest(gap, F.lit(1.0)))
                    .alias("overdue"),
                    (F.coalesce("sales_60", F.lit(0.0)) * 3.0
                     / F.greatest(F.abs(F.coalesce("sales_180", F.lit(0.0))), F.lit(1.0)))
                    .alias("sales_trend"),
                    (F.col("days_90") / F.col("days_180")).cast("double").alias("recent_share")))


def lapse_labels(daily: DataFrame, examples: DataFrame, first_cut: dt.date, last_cut: dt.date,
                 horizon: int = 60) -> DataFrame:
    """label 1 when the customer has no line in the ``horizon`` days after the cutoff."""
    seen = (_fan_out(daily, first_cut, last_cut, 0, horizon)
            .where(F.col("full_date") > F.col("cutoff"))
            .select("customer_id", "cutoff").distinct().withColumn("active", F.lit(1)))
    return (examples.join(seen, ["customer_id", "cutoff"], "left")
            .withColumn("label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0))
            .drop("active"))


@dataclass
class ChurnModel:
    scores: DataFrame
    auc: float | None


def _month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out, y, m = [], first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        y, m = nxt.year, nxt.month


def _churn_pipelines(seed: int) -> list[Pipeline]:
    """Three different learners whose probabilities are averaged."""
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return [
        Pipeline(stages=[assemble, GBTClassifier(maxIter=40, maxDepth=4, seed=seed)]),
        Pipeline(stages=[assemble, RandomForestClassifier(numTrees=100, maxDepth=6, seed=seed)]),
        Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                         StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                         LogisticRegression(maxIter=100, regParam=0.01)]),
    ]


def churn_risk(fact, dim_date, train_until="2026-07-31", score_at="2026-09-30",
               check_from="2026-10-01", check_to="2026-11-29", horizon=60, window=180,
               train_months=12, seed=7) -> ChurnModel:
    """Probability that each active customer lapses in the next ``horizon`` days.

    Training examples are (customer, month-end cutoff) pairs over the last
    ``train_months`` cutoffs whose whole label window ends by
    ``train_until``; no feature or label looks past it.  Scoring uses lines
    up to ``score_at`` only, for customers with a line in the ``window``
    days before it.  The risk is the mean probability of a boosted-tree, a
    random-forest and a logistic model, which ranks more steadily than any
    one of them.  When check dates are given, the area under the ROC curve
    against what actually happened is returned.
    """
    train_until, score_at = to_date(train_until), to_date(score_at)
    if score_at != _month_ends(score_at.replace(day=1), score_at)[-1]:
        raise ValueError("the scoring cutoff must be a month end")
    ensure_checkpoint_dir(fact.sparkSession)
    # Every set of examples starts from these rows, so the fact is read and summed once.
    daily = daily_customer_sales(fact, dim_date).checkpoint()
    cuts = _month_ends(dt.date(2000, 1, 1), train_until - dt.timedelta(days=horizon))
    cuts = cuts[-train_months:]
    history = daily.where(F.col("full_date") <= F.lit(train_until))
    train = lapse_labels(history, customer_features(history, cuts[0], cuts[-1], window),
                         cuts[0], cuts[-1], horizon).cache()
    past = daily.where(F.col("full_date") <= F.lit(score_at))
    current = customer_features(past, score_at, score_at, window).cache()
    scored = current
    for i, pipe in enumerate(_churn_pipelines(seed)):
        kept = [name for name in scored.columns if name not in ("features", "probability")]
        scored = pipe.fit(train).transform(scored).select(*kept, vector_to_array("probability")[1].alias(f"p{i}"))
    scores = scored.select("customer_id", ((F.col("p0") + F.col("p1") + F.col("p2")) / 3.0)
                           .alias("risk"))
    auc = None
    if check_from and check_to:
        after = (daily.where(F.col("full_date").between(F.lit(to_date(check_from)),
                                                        F.lit(to_date(check_to))))
                 .select("customer_id").distinct().withColumn("active", F.lit(1)))
        truth = (scores.join(after, "customer_id", "left")
                 .withColumn("label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)))
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk",
                                            labelCol="label").evaluate(truth)
    return ChurnModel(scores, auc)


SEGMENT_FEATURES = ["recency_days", "frequency", "monetary", "margin_pct"]


def customer_segments(fact, dim_date, as_of="2026-11-30", k: int = 5, seed: int = 11):
    """K-means segments of customers on recency, frequency, spend and margin.

    Features are one row per customer (last 365 days, spend on a log scale),
    standardized, then clustered; segments are numbered by average spend,
    0 the highest, and named by how recent and how large they are.
    """
    day = to_date(as_of)
    lines = dated_lines(fact, dim_date, ["customer_id", "invoice_no", "sales_amount",
                                         "profit_amount"], until=day)
    recent = F.col("full_date") > F.date_sub(F.lit(day), 365)
    per = lines.groupBy("customer_id").agg(
        F.max("full_date").alias("last_order_date"),
        F.count_distinct(F.when(recent, F.col("invoice_no"))).alias("frequency"),
        F.sum(F.when(recent, F.col("sales_amount"))).cast("double").alias("monetary"),
        F.sum(F.when(recent, F.col("profit_amount"))).cast("double").alias("profit"))
    feats = per.select(
        "customer_id",
        F.datediff(F.lit(day), "last_order_date").cast("double").alias("recency_days"),
        F.col("frequency").cast("double"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.coalesce(F.when(F.col("monetary") > 0, 100.0 * F.col("profit") / F.col("monetary")),
                   F.lit(0.0)).alias("margin_pct"))
    model_in = feats.select("*", F.log1p(F.greatest("monetary", F.lit(0.0))).alias("log_spend"),
                            F.log1p("recency_days").alias("log_recency"),
                            F.log1p("frequency").alias("log_frequency"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=["log_recency", "log_frequency", "log_spend", "margin_pct"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")])
    clustered = pipe.fit(model_in).transform(model_in)
    order = (clustered.groupBy("cluster")
             .agg(F.avg("monetary").alias("avg_spend"), F.avg("recency_days").alias("avg_recency"))
             .withColumn("segment", F.row_number().over(
                 Window.orderBy(F.col("avg_spend").desc(), F.col("cluster"))) - 1))
    name = (F.when(F.col("avg_recency") > 180, F.lit("lapsed"))
            .when(F.col("avg_recency") > 60, F.lit("cooling"))
            .otherwise(F.lit("active")))
    size = F.when(F.col("segment") == 0, F.lit("top")).otherwise(
        F.concat(F.lit("tier "), F.col("segment").cast("string")))
    return (clustered.join(order, "cluster")
            .select("customer_id", F.col("segment").cast("int").alias("segment"),
                    F.concat_ws(" ", size, name).alias("segment_name"),
                    "recency_days", F.col("frequency").cast("bigint").alias("frequency"),
                    "monetary", "margin_pct"))


#: Months whose mean is the forecast.
FORECAST_MONTHS = 6


def monthly_series(fact, dim_date, key: str, since: dt.date | None = None) -> DataFrame:
    """(key, month, sales) monthly totals per customer or item, from ``since`` on."""
    return (dated_lines(fact, dim_date, [key, "sales_amount"], since=since)
            .groupBy(key, F.trunc("full_date", "month").alias("month"))
            .agg(F.sum("sales_amount").cast("double").alias("sales")))


def forecast_next_month(series: DataFrame, key: str, last_month: dt.date,
                        months: int = FORECAST_MONTHS) -> DataFrame:
    """Next month's sales per key: the mean of its last ``months`` months.

    Months without sales count as zero.  On held-out months this beat the
    last month alone, shorter and longer means, and a seasonally adjusted
    blend, for both customers and items.  One grouped aggregate per key.
    """
    target = (last_month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    m = F.col("month")
    hist = series.where((m >= F.add_months(F.lit(target), -months)) & (m < F.lit(target)))
    return (hist.groupBy(key).agg((F.sum("sales") / F.lit(float(months))).alias("forecast"))
            .select(key, F.lit(target).alias("month"), F.greatest("forecast", F.lit(0.0))
                    .alias("forecast")))


def sales_forecast(fact, dim_date, last_month="2026-10-31") -> DataFrame:
    """Next month's sales forecast per customer and per item, one table.

    ``last_month`` is the last month the history holds whole; loads lag
    the invoices, so the month in progress at the close is left out.
    """
    last = to_date(last_month)
    since = dt.date(last.year - (last.month < FORECAST_MONTHS),
                    (last.month - FORECAST_MONTHS) % 12 + 1, 1)
    out = []
    for level, key in (("customer", "customer_id"), ("item", "item_id")):
        fc = forecast_next_month(monthly_series(fact, dim_date, key, since), key, last)
        out.append(fc.select(F.lit(level).alias("level"), F.col(key).alias("id"), "month",
                             "forecast"))
    return out[0].unionByName(out[1])


def forecast_error(fact, dim_date, key: str, holdout_month="2026-10-01") -> float:
    """Weighted absolute percentage error of the forecast on a held-out month."""
    month = to_date(holdout_month)
    prev = month - dt.timedelta(days=1)
    series = monthly_series(fact, dim_date, key)
    fc = forecast_next_month(series.where(F.col("month") < F.lit(month)), key, prev)
    actual = series.where(F.col("month") == F.lit(month)).select(key, F.col("sales").alias("actual"))
    both = fc.join(actual, key, "full").na.fill(0.0, ["forecast", "actual"])
    r = both.agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("err"),
                 F.sum(F.abs("actual")).alias("tot")).first()
    return float(r["err"] / r["tot"]) if r["tot"] else float("nan")


RECOMMENDATIONS = "customer_id long, rank int, item_id long, score double"


def item_recommendations(fact, dim_date, as_of="2026-11-30", top_n: int = 10,
                         recent_days: int = 60, seed: int = 5) -> DataFrame:
    """Items each customer is likely to buy, learned from similar customers' baskets.

    Implicit-feedback ALS over (customer, item, lines bought); items the
    customer bought in the last ``recent_days`` are left out, so what
    remains are products to win back or to introduce.
    """
    spark, day = fact.sparkSession, to_date(as_of)
    ensure_checkpoint_dir(spark)
    lines = dated_lines(fact, dim_date, ["customer_id", "item_id"], until=day)
    bought = lines.groupBy("customer_id", "item_id").agg(
        F.count(F.lit(1)).cast("float").alias("strength"),
        F.max("full_date").alias("last_date"))
    # The model takes 32-bit ids, so customers and items are numbered.
    customers, items = (numbered(bought.select(key).dropna().distinct(), key)
                        .select(key, F.col("number").cast("int").alias(name)).checkpoint()
                        for key, name in (("customer_id", "user"), ("item_id", "item")))
    bought = (bought.join(broadcast_if_small(customers), "customer_id")
              .join(broadcast_if_small(items), "item_id").checkpoint())
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=16, maxIter=10, regParam=0.05, alpha=10.0, seed=seed,
              coldStartStrategy="drop", nonnegative=True)
    model = als.fit(bought.select("user", "item", "strength"))
    recent = (bought.where(F.col("last_date") > F.date_sub(F.lit(day), recent_days))
              .select("user", "item"))
    # Each customer gets enough items to leave out the recent ones, in steps of four times as many.
    counts = (customers.select("user").join(recent.groupBy("user").count(), "user", "left")
              .select("user", F.coalesce("count", F.lit(0)).alias("n")).checkpoint())
    most, low, found = counts.agg(F.max("n")).first()[0], -1, []
    while most is not None and low < most:
        high = max(20, 4 * low)
        some = counts.where((F.col("n") > low) & (F.col("n") <= high)).select("user")
        found.append(model.recommendForUserSubset(some, top_n + high))
        low = high
    if not found:
        return spark.createDataFrame([], RECOMMENDATIONS)
    recs = (reduce(DataFrame.unionByName, found)
            .select("user", F.explode("recommendations").alias("rec"))
            .select("user", F.col("rec.item").alias("item"), F.col("rec.rating").alias("score"))
            .join(recent, ["user", "item"], "left_anti").join(broadcast_if_small(items), "item"))
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item_id"))
    return (recs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .join(broadcast_if_small(customers), "user")
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "item_id",
                    F.col("score").cast("double").alias("score")))


def margin_anomalies(fact, dim_date, threshold: float = 6.0, min_lines: int = 8) -> DataFrame:
    """Lines whose margin is far from what is usual for the item, customer and month.

    Robust z-scores: distance from the median in units of 1.4826 x MAD
    (with a floor), against three baselines: the item over all history, the
    item in the line's month, and the customer-item pair.  Medians and MADs
    come from ``percentile_approx`` per group; groups with fewer than
    ``min_lines`` lines give no baseline.  A line is flagged when its
    largest z-score exceeds ``threshold``, or when its margin is NULL while
    it has sales.
    """
    lines = dated_lines(fact, dim_date, ["sales_id", "customer_id", "item_id", "margin_pct",
                                         "sales_amount"])
    lines = lines.select("sales_id", "customer_id", "item_id", "full_date",
                         F.trunc("full_date", "month").alias("month"),
                         F.col("margin_pct").cast("double").alias("margin"), "sales_amount")

    def baseline(keys, name):
        med = (lines.where(F.col("margin").isNotNull()).groupBy(*keys)
               .agg(F.percentile_approx("margin", 0.5, 1000).alias(f"{name}_median"),
                    F.count(F.lit(1)).alias(f"{name}_n")))
        dev = (lines.join(med, keys).where(F.col("margin").isNotNull())
               .groupBy(*keys)
               .agg(F.percentile_approx(F.abs(F.col("margin") - F.col(f"{name}_median")), 0.5, 1000)
                    .alias(f"{name}_mad")))
        return med.join(dev, keys).where(F.col(f"{name}_n") >= min_lines)

    scored = lines
    zs = []
    for keys, name in ((["item_id"], "item"), (["item_id", "month"], "item_month"),
                       (["customer_id", "item_id"], "pair")):
        scored = scored.join(baseline(keys, name), keys, "left")
        scale = F.greatest(F.lit(1.4826) * F.col(f"{name}_mad"), F.lit(0.5))
        z = F.abs(F.col("margin") - F.col(f"{name}_median")) / scale
        scored = scored.withColumn(f"z_{name}", z)
        zs.append(F.col(f"z_{name}"))
    worst = F.greatest(*zs)
    reason = (F.when(F.col("margin").isNull() & (F.col("sales_amount") != 0), F.lit("missing_margin"))
              .when(F.col("z_item") > threshold, F.lit("unusual_for_item"))
              .when(F.col("z_item_month") > threshold, F.lit("unusual_for_item_month"))
              .when(F.col("z_pair") > threshold, F.lit("unusual_for_customer_item")))
    return (scored.withColumn("robust_z", worst).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("sales_id", "customer_id", "item_id", "full_date",
                    F.col("margin").alias("margin_pct"), F.col("item_median").alias("item_median"),
                    "robust_z", "reason"))


def recommendation_hit_rate(fact, dim_date, as_of="2026-08-31", days=61, top_n: int = 10):
    """Held-out check of ``item_recommendations``, with a popularity baseline.

    Recommends as of ``as_of`` from history up to it.  Among recommended
    customers who bought anything in the next ``days`` days, returns the
    share who bought at least one recommended item, and the share who
    bought at least one of the ``top_n`` most-bought items overall (the
    baseline, which may name items the customer already buys; the model
    leaves recent purchases out, so it aims at a harder target).
    """
    day = to_date(as_of)
    history = dated_lines(fact, dim_date, ["sales_id", "customer_id", "item_id"], until=day)
    history_fact = fact.join(history.select("sales_id"), "sales_id", "left_semi")
    recs = item_recommendations(history_fact, dim_date, as_of=day, top_n=top_n)
    future = (dated_lines(fact, dim_date, ["customer_id", "item_id"],
                          since=day + dt.timedelta(days=1), until=day + dt.timedelta(days=days))
              .select("customer_id", "item_id").distinct())
    scope = (recs.select("customer_id").distinct()
             .join(future.select("customer_id").distinct(), "customer_id", "left_semi")).cache()
    n = scope.count()
    if not n:
        return float("nan"), float("nan")
    model_hits = (future.join(recs.select("customer_id", "item_id"), ["customer_id", "item_id"],
                              "left_semi")
                  .select("customer_id").distinct().join(scope, "customer_id", "left_semi").count())
    popular = (history.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), "item_id").limit(top_n).select("item_id"))
    base_hits = (future.join(F.broadcast(popular), "item_id", "left_semi")
                 .select("customer_id").distinct().join(scope, "customer_id", "left_semi").count())
    scope.unpersist()
    return model_hits / n, base_hits / n
