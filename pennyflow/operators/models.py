"""Learned views of the ledger: a fraud classifier and card spending profiles.

Training sets are small (labelled reports, one vector per card) but scoring and
assignment run over every row as ordinary distributed expressions; the only
values brought to the driver are model parameters and k centroids.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.functions.timeutil import MICROS_PER_HOUR
from pennyflow.operators import fraud

OWN_FEATURES = ["log_amount", "refund", "foreign", "no_country", "online", "hour_sin", "hour_cos", "directory_merchant"]
FEATURES = OWN_FEATURES + ["amount_outlier", "velocity", "country_change"]
# Labelled rows that one task takes in each step of a fit.
TRAINING_ROWS = 100_000


def own_features(home_country: str = "GB") -> list[Column]:
    """The features that a categorized transaction has by itself, in the order of ``OWN_FEATURES``."""
    hour = (F.pmod(F.unix_micros("ts"), F.lit(24 * MICROS_PER_HOUR)) / MICROS_PER_HOUR) * (2 * math.pi / 24)
    return [
        F.log1p(F.abs(F.col("amount").cast("double"))).alias("log_amount"),
        (F.col("amount") < 0).cast("double").alias("refund"),
        F.coalesce(F.col("location_country") != home_country, F.lit(False)).cast("double").alias("foreign"),
        F.col("location_country").isNull().cast("double").alias("no_country"),
        F.coalesce(F.col("channel") == "online", F.lit(False)).cast("double").alias("online"),
        F.sin(hour).alias("hour_sin"), F.cos(hour).alias("hour_cos"),
        (F.col("category_source") == "merchant").cast("double").alias("directory_merchant")]


def fraud_features(categorized: DataFrame, key: str = "card_last4", home_country: str = "GB") -> DataFrame:
    """Per transaction: features from its own cleaned values, its category source,
    and the fraud rules, which look only at earlier transactions of its card."""
    alerts = fraud.fraud_alerts(categorized.drop("merchant_key", "category", "category_source", "mcc",
                                                 "online_only", "in_directory"), key)
    flags = alerts.select("id", F.split("rules", ",").alias("_rules"))
    rows = categorized.join(flags, "id", "left")

    def rule(name: str) -> Column:
        return F.coalesce(F.array_contains("_rules", name), F.lit(False)).cast("double")

    return rows.select("id", *own_features(home_country), *[rule(name).alias(name) for name in fraud.RULES])


def _pipeline(features: list[str] = FEATURES) -> Pipeline:
    """Assemble the features and fit a logistic regression (which standardizes them)."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=25, tol=1e-5,
                           standardization=True),
    ])


def for_training(labelled: DataFrame, rows: int) -> DataFrame:
    """The ``labelled`` rows, of which there are ``rows``, in as few parts as they need.

    A fit passes over them dozens of times, and each part sends a result to the driver each time.
    """
    return labelled.coalesce(max(1, -(-rows // TRAINING_ROWS)))


def fraud_weights(features: DataFrame, labels: DataFrame, names: list[str]) -> dict[str, float]:
    """The weight of each named feature, and of ``intercept``, in a logistic model of the labelled rows.

    Empty when the labels don't hold both kinds: then nothing tells them apart.
    """
    labelled = (features.join(labels.filter(F.col("label").isin("fraud", "not_fraud")), "id")
                .withColumn("_label", (F.col("label") == "fraud").cast("double"))).persist()
    try:
        counts = [r["count"] for r in labelled.groupBy("_label").count().collect()]
        if len(counts) < 2:
            return {}
        model = _pipeline(names).fit(for_training(labelled, sum(counts))).stages[-1]
        return {"intercept": float(model.intercept), **dict(zip(names, map(float, model.coefficients)))}
    finally:
        labelled.unpersist()


def _fraud_probability(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("id", vector_to_array("probability")[1].alias("fraud_score"))


def fraud_scores(features: DataFrame, labels: DataFrame, folds: int = 3) -> DataFrame:
    """A fraud probability for every transaction.

    Labelled transactions are scored out of fold: they are split into ``folds``
    groups by a hash of the id, and each group is scored by a model trained on
    the others, so no score comes from a model that saw its label.  All other
    transactions are scored by a model trained on every label.  Only the
    labelled rows (one per report) are cached for the repeated fits.
    """
    labelled = (features.join(labels.filter(F.col("label").isin("fraud", "not_fraud")), "id")
                .withColumn("_label", (F.col("label") == "fraud").cast("double"))
                .withColumn("_fold", F.pmod(F.xxhash64("id"), F.lit(folds)))).persist()
    counts = labelled.groupBy("_fold", "_label").agg(F.count(F.lit(1)).alias("n")).collect()
    classes = {r["_label"] for r in counts}
    if len(classes) < 2:
        # Nothing to tell apart: a score from the only class would come from the rows' own labels.
        return features.select("id", F.lit(0.5).alias("fraud_score"))
    taught = for_training(labelled, sum(r["n"] for r in counts))
    parts = []
    for k in range(folds):
        if len({r["_label"] for r in counts if r["_fold"] != k}) < 2:
            # The other folds hold one class only, so no model can tell: an uninformed score.
            parts.append(labelled.filter(F.col("_fold") == k).select("id", F.lit(0.5).alias("fraud_score")))
            continue
        train = taught.filter(F.col("_fold") != k)
        held = labelled.filter(F.col("_fold") == k)
        parts.append(_fraud_probability(_pipeline().fit(train), held))
    full = _pipeline().fit(taught)
    unlabelled = features.join(labelled.select("id"), "id", "left_anti")
    scored = _fraud_probability(full, unlabelled)
    for part in parts:
        scored = scored.unionByName(part)
    return scored


def spending_vectors(categorized: DataFrame, currency: str = "GBP", key: str = "card_last4") -> DataFrame:
    """Per card: the share of its positive spending in each category."""
    cats = schemas.CATEGORIES + [schemas.UNCATEGORIZED]
    rows = categorized.filter((F.col("currency") == currency) & F.col(key).isNotNull() & (F.col("amount") > 0))
    pivoted = rows.groupBy(key).pivot("category", cats).agg(F.sum("amount"))
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in cats), F.lit(0))
    shares = [(F.coalesce(F.col(c), F.lit(0)).cast("double") / total.cast("double")) for c in cats]
    return pivoted.select(key, F.array(*shares).alias("vector"))


def _distance(vector: Column, centre: list[float]) -> Column:
    return F.sqrt(sum(((vector[i] - F.lit(float(c))) ** 2 for i, c in enumerate(centre)), F.lit(0.0)))


def _assign(vectors: DataFrame, centres: list[list[float]]) -> DataFrame:
    dists = [_distance(F.col("vector"), c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = F.lit(len(centres) - 1)
    for j in reversed(range(len(centres) - 1)):
        cluster = F.when(dists[j] == best, F.lit(j)).otherwise(cluster)
    return vectors.select("*", cluster.cast("int").alias("cluster"), best.alias("distance"))


def kmeans_fixed_point(vectors: DataFrame, key: str = "card_last4", k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters that are an exact fixed point of Lloyd's algorithm.

    Spark ML's k-means|| gives the starting centres; Lloyd rounds (assign each
    vector to its nearest centre, move each centre to its members' mean) then
    run until no vector changes cluster.  An emptied cluster is restarted at the
    vector farthest from its centre.  k drops only when there are fewer
    distinct vectors.
    """
    vectors = vectors.persist()
    distinct = vectors.select("vector").distinct().count()
    k = min(k, distinct)
    if k == 0:
        return vectors.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    model = KMeans(k=k, seed=seed, featuresCol="_v").fit(vectors.select(array_to_vector("vector").alias("_v")))
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    dims = len(centres[0])
    assigned = _assign(vectors, centres).persist()
    while True:
        stats = assigned.groupBy("cluster").agg(
            *[F.avg(F.col("vector")[i]).alias(f"c{i}") for i in range(dims)]).collect()
        means = {r["cluster"]: [r[f"c{i}"] for i in range(dims)] for r in stats}
        empty = [j for j in range(len(centres)) if j not in means]
        if empty:
            far = assigned.orderBy(F.desc("distance"), key).select("vector").first()["vector"]
            means[empty[0]] = [float(x) for x in far]
        centres = [means.get(j, centres[j]) for j in range(len(centres))]
        moved = _assign(vectors, centres).persist()
        changed = (moved.alias("a").join(assigned.alias("b"), key)
                   .filter(F.col("a.cluster") != F.col("b.cluster")).limit(1).count())
        assigned.unpersist()
        assigned = moved
        if not empty and changed == 0:
            break
    return assigned.select(key, "cluster", "distance")
