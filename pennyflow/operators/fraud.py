"""Fraud rules over each card's transaction history, and the alerts they raise.

A card may hold a large share of all rows, so no rule partitions a window by
card alone.  Each card's timeline is cut into fixed time buckets; a bucket's
window partition holds its own rows plus copies of the few earlier rows its
rule can look back to (``time_context``), and only the bucket's own rows are
scored.  The amount rule cuts only busy cards, and its row-count history uses a
small carry table of each bucket's last rows instead (``amount_outliers``).  Results are exact and
identical to one window over the whole card.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.functions.timeutil import parse_duration_micros, utc_day

RULES = ["amount_outlier", "country_change", "velocity"]
# Amounts of one spender and currency that a task may compare in one go.
BUSY_ROWS = 100_000


def time_context(rows: DataFrame, keys: Sequence[str], width_us: int, lookback_us: int) -> DataFrame:
    """Rows tagged with ``_bucket`` (time bucket of ``width_us``) and ``_context``.

    Every row appears once in its own bucket with ``_context`` false, and once
    more, with ``_context`` true, in each later bucket whose start is less than
    ``lookback_us`` after it.  A window partitioned by ``keys`` and ``_bucket``
    then sees everything a rule looking back ``lookback_us`` needs.
    """
    m = F.unix_micros(F.col("ts"))
    bucket = F.floor(m / width_us)
    reach = -(-lookback_us // width_us)
    copies = [F.struct(bucket.alias("b"), F.lit(False).alias("c"))]
    copies += [F.when(m >= (bucket + k) * width_us - lookback_us,
                      F.struct((bucket + k).alias("b"), F.lit(True).alias("c")))
               for k in range(1, reach + 1)]
    tagged = rows.withColumn("_m", m).withColumn("_copy", F.explode(F.array(*copies)))
    return (tagged.filter(F.col("_copy").isNotNull())
            .withColumn("_bucket", F.col("_copy.b")).withColumn("_context", F.col("_copy.c"))
            .drop("_copy"))


def velocity(clean: DataFrame, key: str = "card_last4", within: str = "1 hour", min_prior: int = 2,
             bucket_width: str | None = None) -> DataFrame:
    """Rows whose spender has at least ``min_prior`` other rows in [ts - within, ts)."""
    w = parse_duration_micros(within)
    width = parse_duration_micros(bucket_width) if bucket_width else w
    rows = clean.filter(F.col(key).isNotNull()).select("id", key, "ts")
    ctx = time_context(rows, [key], width, w)
    frame = Window.partitionBy(key, "_bucket").orderBy("_m").rangeBetween(-w, -1)
    counted = ctx.withColumn("prior_count", F.count(F.lit(1)).over(frame))
    return (counted.filter(~F.col("_context") & (F.col("prior_count") >= min_prior))
            .select("id", key, "ts", F.col("prior_count").cast("bigint").alias("prior_count")))


def country_change(clean: DataFrame, key: str = "card_last4", within: str = "2 hours",
                   bucket_width: str | None = None) -> DataFrame:
    """In-person rows in another country than the spender's previous in-person row.

    The previous row must be at most ``within`` earlier (equal times count).
    """
    w = parse_duration_micros(within)
    width = parse_duration_micros(bucket_width) if bucket_width else w
    rows = clean.filter(F.col(key).isNotNull() & (F.col("channel") == "card_present")
                        & F.col("location_country").isNotNull()).select(
        "id", key, "ts", F.col("location_country").alias("country"))
    ctx = time_context(rows, [key], width, w)
    order = Window.partitionBy(key, "_bucket").orderBy("_m", "id")
    prev = ctx.select("*", F.lag("country").over(order).alias("previous_country"),
                      F.lag("id").over(order).alias("previous_id"),
                      F.lag("_m").over(order).alias("_prev_m"))
    flagged = prev.filter(~F.col("_context") & (F.col("previous_country") != F.col("country"))
                          & (F.col("_m") - F.col("_prev_m") <= w))
    return flagged.select("id", key, "ts", "country", "previous_country", "previous_id")


def _pence(amount: Column) -> Column:
    return (amount * 100).cast("decimal(20,0)")


def amount_outliers(clean: DataFrame, key: str = "card_last4", history: int = 20, min_history: int = 5,
                    z: int = 3, bucket_width: str | None = None, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Rows whose amount is more than ``z`` standard deviations above the mean of
    the spender's previous ``history`` amounts in that currency.

    With pence ``c`` and the history's count ``n``, sum ``s`` and sum of squares
    ``q``, a row is flagged when n >= min_history, n*c > s and
    (n*c - s)^2 > z^2 * (n*q - s^2), in exact integer arithmetic.

    Rows are ordered by (ts, id) per (spender, currency).  Those of more than
    ``busy_rows`` rows are cut into days, or all are cut into buckets of
    ``bucket_width`` when it is given.  The last ``history`` rows of every bucket
    form a small carry table; numbering it per spender gives, for each bucket, the
    ``history`` rows just before it, which are copied into the bucket's window partition.
    """
    width = parse_duration_micros(bucket_width or "1 day")
    part = [key, "currency"]
    rows = clean.filter(F.col(key).isNotNull() & F.col("currency").isNotNull()).select(
        "id", key, "currency", "ts", "amount", F.unix_micros("ts").alias("_m"), _pence(F.col("amount")).alias("_c"))
    bucket = F.floor(F.col("_m") / width)
    if bucket_width:
        rows = cut = rows.withColumn("_bucket", bucket)
    else:
        # At most one in ``busy_rows`` rows is left here, so sending them to every task is cheap.
        busy = F.broadcast(rows.groupBy(*part).count().filter(F.col("count") > busy_rows).select(*part, F.lit(True).alias("_busy")))
        cut = rows.join(busy, part).withColumn("_bucket", bucket).drop("_busy")
        rows = rows.join(busy, part, "left").withColumn("_bucket", F.when(F.col("_busy"), bucket)).drop("_busy")
    latest = Window.partitionBy(*part, "_bucket").orderBy(F.desc("_m"), F.desc("id"))
    tails = cut.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") <= history).drop("_r")
    numbered = tails.withColumn("_pos", F.row_number().over(Window.partitionBy(*part).orderBy("_m", "id")))
    starts = numbered.groupBy(*part, "_bucket").agg(F.min("_pos").alias("_start")).filter(F.col("_start") > 1)
    before = F.sequence(F.greatest(F.col("_start") - history, F.lit(1)), F.col("_start") - 1)
    carried = (numbered.drop("_bucket").join(starts.select(*part, "_bucket", F.explode(before).alias("_pos")), [*part, "_pos"])
               .drop("_pos").withColumn("_context", F.lit(True)))
    scored = rows.withColumn("_context", F.lit(False)).unionByName(carried)
    frame = Window.partitionBy(*part, "_bucket").orderBy("_m", "id").rowsBetween(-history, -1)
    stats = scored.select(
        "*", F.count(F.lit(1)).over(frame).alias("_n"), F.sum("_c").over(frame).alias("_s"),
        F.sum(F.try_multiply(F.col("_c"), F.col("_c"))).over(frame).alias("_q")).filter(~F.col("_context"))
    n = F.col("_n").cast("decimal(38,0)")
    s, q, c = F.col("_s"), F.col("_q"), F.col("_c")
    lead = F.try_subtract(F.try_multiply(n, c), s)
    exact = F.try_subtract(F.try_multiply(lead, lead),
                           F.try_multiply(F.lit(z * z).cast("decimal(38,0)"),
                                          F.try_subtract(F.try_multiply(n, q), F.try_multiply(s, s))))
    nd, sd, qd, cd = (x.cast("double") for x in (n, s, q, c))
    approx = (nd * cd - sd) * (nd * cd - sd) - z * z * (nd * qd - sd * sd)
    beyond = F.when(exact.isNotNull(), exact > 0).otherwise(approx > 0)
    above = F.when(lead.isNotNull(), lead > 0).otherwise(nd * cd > sd)
    flagged = stats.filter((F.col("_n") >= min_history) & above & beyond)
    return flagged.select("id", key, "currency", "ts", "amount", F.col("_n").cast("int").alias("history_count"))


def fraud_alerts(clean: DataFrame, key: str = "card_last4") -> DataFrame:
    """One row per transaction flagged by any rule, naming the rules in order."""
    hits = (amount_outliers(clean, key).select("id", key, "ts", F.lit("amount_outlier").alias("rule"))
            .unionByName(country_change(clean, key).select("id", key, "ts", F.lit("country_change").alias("rule")))
            .unionByName(velocity(clean, key).select("id", key, "ts", F.lit("velocity").alias("rule"))))
    grouped = hits.groupBy("id").agg(F.first(key).alias(key), F.first("ts").alias("ts"),
                                     F.array_sort(F.collect_set("rule")).alias("_rules"))
    return grouped.select("id", key, "ts", F.array_join("_rules", ",").alias("rules"),
                          F.size("_rules").cast("int").alias("rule_count"))


def sessions(clean: DataFrame, key: str = "card_last4", gap: str = "30 minutes",
             bucket_width: str = "1 hour") -> DataFrame:
    """Bursts of a spender's activity separated by more than ``gap`` of quiet.

    A row opens a session when the spender's previous row is more than ``gap``
    earlier (found within the row's time bucket and its context).  Each row's
    session start is the latest opening at or before it: inside its bucket, or
    carried from earlier buckets through a per-bucket table of last openings.
    """
    g = parse_duration_micros(gap)
    width = parse_duration_micros(bucket_width)
    rows = clean.filter(F.col(key).isNotNull()).select("id", key, "ts", F.lower("merchant").alias("_merchant"))
    ctx = time_context(rows, [key], width, g)
    order = Window.partitionBy(key, "_bucket").orderBy("_m", "id")
    prev = F.lag("_m").over(order)
    opened = ctx.withColumn("_opens", prev.isNull() | (F.col("_m") - prev > g)).filter(~F.col("_context"))
    opening = F.when(F.col("_opens"), F.col("_m"))
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    marked = opened.withColumn("_inside", F.max(opening).over(upto))
    last_open = marked.groupBy(key, "_bucket").agg(F.max(opening).alias("_last"))
    carry = last_open.select(key, "_bucket", F.max("_last").over(
        Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    placed = marked.join(carry, [key, "_bucket"]).withColumn(
        "_start", F.coalesce(F.col("_inside"), F.col("_carry")))
    return placed.groupBy(key, F.timestamp_micros("_start").alias("session_start")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("_merchant").alias("merchants"))


def report_labels(reports: DataFrame) -> DataFrame:
    """(id, label): the trimmed, lower-cased verdict of each reported transaction's
    latest report (largest reported_at, then report_id)."""
    latest = reports.groupBy("txn_id").agg(
        F.max(F.struct("reported_at", "report_id", "verdict")).alias("_r"))
    return latest.select(F.col("txn_id").alias("id"), F.lower(F.trim(F.col("_r.verdict"))).alias("label"))


def latest_labels(reports: DataFrame, ledger: DataFrame) -> DataFrame:
    """The labels of :func:`report_labels` whose transaction is stored."""
    return report_labels(reports).join(ledger.select("id"), "id", "left_semi")


def rule_quality(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision and recall of each rule, and of any rule, on labelled transactions."""
    joined = labels.join(alerts.select("id", F.split("rules", ",").alias("_rules")), "id", "left")
    fraud = F.col("label") == "fraud"
    aggs = [F.count(F.when(fraud, 1)).alias("_fraud")]
    names = RULES + ["any"]
    for rule in names:
        hit = F.col("_rules").isNotNull() if rule == "any" else F.coalesce(
            F.array_contains("_rules", rule), F.lit(False))
        aggs += [F.count(F.when(hit, 1)).alias(f"{rule}__flagged"),
                 F.count(F.when(hit & fraud, 1)).alias(f"{rule}__tp")]
    totals = joined.agg(*aggs)
    entries = [F.struct(F.lit(r).alias("rule"), F.col(f"{r}__flagged").alias("flagged"),
                        F.col(f"{r}__tp").alias("true_positives")) for r in names]
    rows = totals.select("_fraud", F.explode(F.array(*entries)).alias("_e")).select("_fraud", "_e.*")
    return rows.select(
        "rule", "flagged", "true_positives", (F.col("_fraud") - F.col("true_positives")).alias("false_negatives"),
        F.when(F.col("flagged") > 0, F.col("true_positives") / F.col("flagged")).alias("precision"),
        F.when(F.col("_fraud") > 0, F.col("true_positives") / F.col("_fraud")).alias("recall"))


def dispute_rate(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Per merchant: transactions, reported ones, fraud ones and fraud rate."""
    joined = clean.select("id", F.lower("merchant").alias("merchant_key")).join(labels, "id", "left")
    grouped = joined.groupBy("merchant_key").agg(
        F.count(F.lit(1)).alias("transactions"), F.count("label").alias("reported"),
        F.count(F.when(F.col("label") == "fraud", 1)).alias("fraud"))
    return grouped.withColumn("fraud_rate", F.col("fraud") / F.col("transactions"))


def daily_alert_counts(alerts: DataFrame, key: str = "card_last4") -> DataFrame:
    """Alerts and distinct cards per UTC day and rule, plus ``any``."""
    per_rule = alerts.select(utc_day(F.col("ts")).alias("day"), key,
                             F.explode(F.array_union(F.split("rules", ","), F.array(F.lit("any")))).alias("rule"))
    return per_rule.groupBy("day", "rule").agg(F.count(F.lit(1)).alias("alerts"),
                                               F.countDistinct(key).alias("cards"))
