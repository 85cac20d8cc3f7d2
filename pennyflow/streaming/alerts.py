"""Real-time alerts on the transactions each ingest micro-batch stores.

Both alert jobs run inside the ingest (``IngestTargets.extra_sinks``), so they
see each transaction once, right after it is stored, and use the ledger as
their state.  Per micro-batch they read only what the rules can look back to:
the last two hours of the batch's cards, the last twenty amounts per card and
currency (kept in a small carry table), and the batch's budget months.  Alerts
are written per batch partition, so retries do not repeat them.  A transaction
that arrives after later ones of its card is scored against what was stored
when it arrived.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import parse_duration_micros
from pennyflow.operators import budgets, enrich, fraud
from pennyflow.sinks.ledger import earlier_than, read_parquet_or_empty, write_batch_partition

TAIL_SCHEMA = ("id string, card_last4 string, currency string, ts timestamp, amount decimal(18,2), "
               "run string, batch_id long")


def last_rows(rows: DataFrame, history: int, keys=("card_last4", "currency")) -> DataFrame:
    """The last ``history`` rows by (ts, id) of each key, cut by day first so no
    window holds a whole key."""
    day = F.floor(F.unix_micros("ts") / 86_400_000_000)
    per_day = rows.withColumn("_day", day).withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys, "_day").orderBy(F.desc("ts"), F.desc("id")))).filter(F.col("_r") <= history)
    ranked = per_day.withColumn("_r", F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("ts"), F.desc("id"))))
    return ranked.filter(F.col("_r") <= history).drop("_r", "_day")


class FraudAlertSink:
    """Scores each batch's new transactions with the three fraud rules."""

    def __init__(self, spark: SparkSession, root: str, history: int = 20, lookback: str = "2 hours"):
        self.spark = spark
        self.alerts = f"{root}/alerts"
        self.tails = f"{root}/tails"
        self.history = history
        self.lookback = lookback

    def _tails_before(self, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> DataFrame:
        stored = read_parquet_or_empty(self.spark, self.tails, TAIL_SCHEMA)
        stored = stored.filter((F.col("run") == run) & (F.col("batch_id") < batch_id))
        latest = stored.agg(F.max("batch_id")).first()[0]
        if latest is None:
            clean = enrich.clean_transactions(earlier()).filter(
                F.col("card_last4").isNotNull() & F.col("currency").isNotNull())
            return last_rows(clean.select("id", "card_last4", "currency", "ts", "amount"), self.history)
        return stored.filter(F.col("batch_id") == latest).select(
            "id", "card_last4", "currency", "ts", "amount")

    def __call__(self, new_rows: DataFrame, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> None:
        fresh = enrich.clean_transactions(new_rows.drop("seq")).persist()
        bounds = fresh.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if bounds["lo"] is None:
            fresh.unpersist()
            write_batch_partition(self.spark.createDataFrame([], "id string, card_last4 string, ts timestamp, "
                                                             "rules string, rule_count int"), self.alerts, run, batch_id)
            return
        cards = fresh.select("card_last4").distinct()
        low, high = (bounds[name].astimezone() for name in ("lo", "hi"))
        recent = enrich.clean_transactions(earlier(
            low - dt.timedelta(microseconds=parse_duration_micros(self.lookback)), high + dt.timedelta(microseconds=1))).join(
            cards, "card_last4", "left_semi")
        window_rows = recent.unionByName(fresh)
        tails = self._tails_before(earlier, run, batch_id)
        amount_rows = (tails.join(fresh.select("card_last4", "currency").distinct(), ["card_last4", "currency"],
                                  "left_semi")
                       .unionByName(fresh.select("id", "card_last4", "currency", "ts", "amount")))
        hits = (fraud.amount_outliers(amount_rows, history=self.history)
                .select("id", "card_last4", "ts", F.lit("amount_outlier").alias("rule"))
                .unionByName(fraud.country_change(window_rows).select("id", "card_last4", "ts",
                                                                      F.lit("country_change").alias("rule")))
                .unionByName(fraud.velocity(window_rows).select("id", "card_last4", "ts",
                                                                F.lit("velocity").alias("rule"))))
        mine = hits.join(fresh.select("id"), "id", "left_semi")
        grouped = mine.groupBy("id").agg(F.first("card_last4").alias("card_last4"), F.first("ts").alias("ts"),
                                         F.array_sort(F.collect_set("rule")).alias("_r"))
        alerts = grouped.select("id", "card_last4", "ts", F.array_join("_r", ",").alias("rules"),
                                F.size("_r").cast("int").alias("rule_count"))
        write_batch_partition(alerts, self.alerts, run, batch_id)
        tail_input = tails.unionByName(fresh.filter(F.col("card_last4").isNotNull() & F.col("currency").isNotNull())
                                       .select("id", "card_last4", "currency", "ts", "amount"))
        write_batch_partition(last_rows(tail_input, self.history), self.tails, run, batch_id)
        fresh.unpersist()

    def read(self) -> DataFrame:
        rows = read_parquet_or_empty(self.spark, self.alerts, "id string, card_last4 string, ts timestamp, "
                                     "rules string, rule_count int, run string, batch_id long")
        return rows.select("id", "card_last4", "ts", "rules", "rule_count")


class BudgetAlertSink:
    """Tells a card holder when a batch's transactions take a monthly category
    budget to its warning level or over it, once per budget and level."""

    def __init__(self, spark: SparkSession, root: str, budget_rows: DataFrame, directory: DataFrame):
        self.spark = spark
        self.alerts = f"{root}/budget-alerts"
        self.budgets = budgets.distinct_budgets(budget_rows)
        self.directory = enrich.directory_entries(directory)

    def __call__(self, new_rows: DataFrame, earlier: Callable[..., DataFrame], run: str, batch_id: int) -> None:
        fresh = enrich.categorize(enrich.clean_transactions(new_rows), self.directory).persist()
        keyed = budgets._counted(fresh).join(self.budgets, budgets.BUDGET_KEYS)
        months = keyed.select("card_last4", "month").distinct()
        span = fresh.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
        if span["lo"] is None:
            fresh.unpersist()
            write_batch_partition(self.read().limit(0), self.alerts, run, batch_id)
            return
        # Only the batch's calendar months matter, and none is longer than this.
        month = dt.timedelta(days=32)
        window = earlier(span["lo"].astimezone() - month, span["hi"].astimezone() + month)
        # Stored cards are cleaned first, or untidy ones would not match the batch's.
        before = budgets._counted(enrich.categorize(enrich.clean_transactions(window).join(
            months.select("card_last4").distinct(), "card_last4", "left_semi"), self.directory))
        spent_before = before.join(months, ["card_last4", "month"], "left_semi").groupBy(
            *budgets.BUDGET_KEYS).agg(F.sum("amount").alias("_before"))
        order = Window.partitionBy(*budgets.BUDGET_KEYS).orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
        running = keyed.join(spent_before, budgets.BUDGET_KEYS, "left").withColumn(
            "_before", F.coalesce(F.col("_before"), F.lit(0))).withColumn(
            "spent_after", (F.col("_before") + F.sum("amount").over(order)).cast("decimal(28,2)"))
        share = F.lit(budgets.WARNING_SHARE).cast("decimal(2,1)")
        levels = running.select(*budgets.BUDGET_KEYS, "id", "ts", "spent_after", F.explode(F.array(
            F.when((F.col("spent_after") >= F.col("budget") * share) & ~(F.col("_before") >= F.col("budget") * share),
                   F.lit("warning")),
            F.when((F.col("spent_after") > F.col("budget")) & ~(F.col("_before") > F.col("budget")),
                   F.lit("over")))).alias("threshold")).filter(F.col("threshold").isNotNull())
        first = levels.groupBy(*budgets.BUDGET_KEYS, "threshold").agg(
            F.min(F.struct("ts", "id", "spent_after")).alias("_f"))
        # A refund may take spending below a level that was already reported.
        told = earlier_than(self._stored(), run, batch_id).select(*budgets.BUDGET_KEYS, "threshold")
        alerts = first.select(*budgets.BUDGET_KEYS, "threshold", "_f.id", "_f.ts", "_f.spent_after").join(
            told, [*budgets.BUDGET_KEYS, "threshold"], "left_anti")
        write_batch_partition(alerts, self.alerts, run, batch_id)
        fresh.unpersist()

    def _stored(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.alerts,
                                     "card_last4 string, category string, currency string, month date, "
                                     "threshold string, id string, ts timestamp, spent_after decimal(28,2), "
                                     "run string, batch_id long")

    def read(self) -> DataFrame:
        return self._stored().drop("run", "batch_id")
