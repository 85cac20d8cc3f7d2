"""Spending categories for merchants, learned from the directory's other entries.

A merchant's evidence is the words of its name and, for each table of transactions, the hint
that its rows carry most.  Naive Bayes weighs each by how the categories of listed merchants
go with it, so a table whose hints say nothing counts for nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.text import tidy
from pennyflow.operators import enrich

# The evidence that every merchant has: it stands for how common a category is.
ANY, NAME = "any", "name"


def _evidence(clean: dict[str, DataFrame], listed: DataFrame) -> DataFrame:
    """(merchant_key, seen, kind, values): what is known of each merchant, one row per kind.

    Merchants are counted by key and hint before anything else, so a busy one is a few rows.
    """
    hints = None
    for table, rows in clean.items():
        counted = (rows.select(F.lower("merchant").alias("merchant_key"), "category_hint").where("merchant_key is not null")
                   .groupBy("merchant_key", "category_hint").count())
        top = counted.groupBy("merchant_key").agg(
            F.max(F.when(F.col("category_hint").isNotNull(), F.struct("count", "category_hint"))).alias("top"))
        part = top.select("merchant_key", F.lit(f"hint of {table}").alias("kind"), F.col("top.category_hint").alias("hint"))
        hints = part if hints is None else hints.unionByName(part)
    names = (hints.select("merchant_key", F.lit(True).alias("seen"))
             .unionByName(listed.select("merchant_key", F.lit(False).alias("seen")))
             .groupBy("merchant_key").agg(F.max("seen").alias("seen")))
    words = F.array_distinct(F.split("merchant_key", " "))
    of_name = names.select("merchant_key", "seen", F.inline(F.array(
        F.struct(F.lit(ANY).alias("kind"), F.array(F.lit("")).alias("values")),
        F.struct(F.lit(NAME).alias("kind"), words.alias("values")))))
    of_use = hints.where("hint is not null").select("merchant_key", F.lit(True).alias("seen"), "kind",
                                                     F.array("hint").alias("values"))
    return of_name.unionByName(of_use)


def predict_categories(clean: dict[str, DataFrame], directory: DataFrame) -> DataFrame:
    """The likeliest category of every merchant in the ``clean`` transactions, by table name.

    A listed merchant is taken out of the counts that judge it, so its own category has no part
    in its prediction.  Equally likely categories go by name.  ``predicted_category`` is null only
    if no entry has a category.
    """
    keyed, _ = enrich.directory_entries(directory)
    listed = keyed.select("merchant_key", F.lower(tidy(F.col("_dir_category"))).alias("known_category"))
    evidence = _evidence(clean, listed).join(listed, "merchant_key", "left")
    each = evidence.select("*", F.size("values").alias("own"), F.explode("values").alias("value")).drop("values")
    labelled = each.where("known_category is not null")

    # Every kind of evidence is counted for all categories, also where one never goes with it.
    categories = listed.agg(F.array_sort(F.collect_set("known_category")))
    by_value = (labelled.groupBy("kind", "value", "known_category").agg(F.count("*").alias("n")))
    by_kind = by_value.groupBy("kind", "known_category").agg(F.sum("n").alias("n"))
    value_counts = by_value.groupBy("kind", "value").agg(
        F.map_from_entries(F.collect_list(F.struct("known_category", "n"))).alias("with_value"), F.sum("n").alias("entries"))
    kind_counts = (by_kind.groupBy("kind").agg(F.map_from_entries(F.collect_list(F.struct("known_category", "n"))).alias("with_kind"))
                   .join(by_value.groupBy("kind").agg(F.countDistinct("value").alias("distinct_values")), "kind"))

    rows = (each.where("seen").join(value_counts, ["kind", "value"], "left").join(kind_counts, "kind", "left")
            .withColumn("category", F.explode_outer(categories.scalar())))
    own = F.coalesce((F.col("category") == F.col("known_category")).cast("int"), F.lit(0))
    with_value = F.coalesce(F.col("with_value")[F.col("category")], F.lit(0)) - own
    with_kind = F.coalesce(F.col("with_kind")[F.col("category")], F.lit(0)) - own * F.col("own")
    # A value that no other entry has says nothing.
    elsewhere = F.col("entries") > F.col("known_category").isNotNull().cast("int")
    weight = F.log(with_value + 1.0) - F.when(F.col("kind") == ANY, 0.0).otherwise(F.log(with_kind + F.col("distinct_values")))
    scores = rows.groupBy("merchant_key", "known_category", "category").agg(
        F.sum(F.when(elsewhere, F.round(weight, 9)).otherwise(0.0).cast("decimal(20,9)")).alias("score"))
    first = Window.partitionBy("merchant_key").orderBy(F.desc("score"), "category")
    return (scores.withColumn("place", F.row_number().over(first)).where("place = 1")
            .select("merchant_key", "known_category", F.col("category").alias("predicted_category")))
