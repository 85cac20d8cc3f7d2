"""From log envelopes to ledger rows: decode, validate, project, deduplicate.

Validation runs before deduplication, so a rejected record can never claim a
transaction id.  Deduplication keeps, per id, the accepted record with the
smallest ``seq`` (first arrival), using a grouped ``min`` over a struct led by
``seq``: the aggregate is combined map-side, so an id redelivered millions of
times costs one row per partition in the shuffle, not one task holding them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyflow import schemas
from pennyflow.functions import payload as P
from pennyflow.functions.timeutil import parse_duration_micros, utc_day

_ENVELOPE_COLUMNS = [f.name for f in schemas.ENVELOPE.fields]
_VALUE_COLUMNS = ["merchant", "category_hint", "amount", "currency", "ts",
                  "location_country", "channel", "card_last4"]


def decode_payloads(envelopes: DataFrame) -> DataFrame:
    """Adds ``payload``: the record text, with any base64 layer undone."""
    return P.decode_payload_columns(envelopes)


def check_payloads(envelopes: DataFrame) -> DataFrame:
    """Envelope columns plus ``payload``, ``reject_reason`` and the ledger values.

    ``reject_reason`` is the first rule that refuses the record, or null:
    bad_encoding, bad_json, missing_key, bad_location, null_id, bad_amount,
    bad_timestamp.  The ledger value columns are meaningful for accepted rows.
    The JSON is parsed once into a variant; each field's type and text are
    computed once in their own projection, which keeps generated code small.
    """
    keep = [F.col(c) for c in envelopes.columns]
    df = decode_payloads(envelopes).select(*keep, "payload", F.try_parse_json("payload").alias("_doc"))
    doc = F.col("_doc")
    df = df.select(*keep, "payload", "_doc", F.md5("payload").alias("_digest"))
    df = df.select(*keep, "payload", "_doc",
                   P.single_json_object(F.col("payload"), doc, F.col("_digest")).alias("_one_object"),
                   *[P.field(doc, k).alias(f"_{k}") for k in ("id", "amount", "timestamp", "location")],
                   *[P.field(doc, k).isNull().alias(f"_{k}_absent") for k in schemas.REQUIRED_KEYS],
                   *[F.try_variant_get(doc, f"$.{k}", "string").alias(k)
                     for k in ("merchant", "category_hint", "currency", "channel", "card_last4")])
    text_cols = ["merchant", "category_hint", "currency", "channel", "card_last4"]
    flags = [f"_{k}_absent" for k in schemas.REQUIRED_KEYS]
    df = df.select(*keep, "payload", "_one_object", "_id", "_location", *flags, *text_cols,
                   *[P.variant_type(F.col(f"_{k}")).alias(f"_{k}_type") for k in ("amount", "timestamp", "location")],
                   *[F.try_variant_get(F.col(f"_{k}"), "$", "string").alias(f"_{k}_text")
                     for k in ("amount", "timestamp")])
    df = df.select(*keep, "payload", "_one_object", "_id", "_location", "_location_type", *flags, *text_cols,
                   P.amount_wide(F.col("_amount_type"), F.col("_amount_text")).alias("_amount_wide"),
                   P.timestamp_text(F.col("_timestamp_type"), F.col("_timestamp_text")).alias("_ts_text"))
    values = df.select(
        *keep, "payload", "_one_object", "_id", *flags,
        P.as_text(F.col("_id")).alias("id"),
        "merchant", "category_hint",
        P.amount_decimal(F.col("_amount_wide")).alias("amount"),
        "currency",
        P.timestamp_value(F.col("_ts_text")).alias("ts"),
        F.when(F.col("_location_type").startswith("OBJECT"),
               F.try_variant_get(F.col("_location"), "$.country", "string")).alias("location_country"),
        "channel", "card_last4",
        F.col("payload").alias("raw"),
        P.location_is_acceptable(F.col("_location"), F.col("_location_type")).alias("_location_ok"),
    )
    missing = None
    for key in schemas.REQUIRED_KEYS:
        absent = F.col(f"_{key}_absent")
        missing = absent if missing is None else (missing | absent)
    reason = (
        F.when(F.col("payload").isNull(), "bad_encoding")
        .when(~F.col("_one_object"), "bad_json")
        .when(missing, "missing_key")
        .when(~F.col("_location_ok"), "bad_location")
        .when(F.is_variant_null(F.col("_id")), "null_id")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("ts").isNull(), "bad_timestamp")
    )
    # The reason comes out of a one-row generator: filters on it stay above the
    # parse instead of being pushed down with the whole parse inlined into them.
    plain = [c for c in values.columns if not c.startswith("_")]
    return values.select(*plain, F.explode(F.array(reason)).alias("reject_reason"))


def validate_payloads(envelopes: DataFrame) -> DataFrame:
    """One row per log record: ``seq``, ``partition_key`` and ``reject_reason``."""
    return check_payloads(envelopes).select("seq", "partition_key", "reject_reason")


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNull())


def rejected(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reject_reason").isNotNull())


def to_ledger(checked: DataFrame) -> DataFrame:
    """The ten ledger columns of each accepted record, led by its ``seq``."""
    return accepted(checked).select("seq", *schemas.LEDGER_COLUMNS)


def parse_flat(decoded: DataFrame) -> DataFrame:
    """Lenient parse of ``payload`` into the eight flat columns, one row per row.

    Missing keys and malformed JSON give nulls; a text amount gives a null
    amount; NaN is not JSON; unknown keys and ``location`` are dropped.
    """
    parsed = F.from_json(F.col("payload"), schemas.FLAT, {"allowNonNumericNumbers": "false"})
    keep = [c for c in decoded.columns if c == "seq"]
    return decoded.select(*keep, parsed.alias("_flat")).select(*keep, "_flat.*")


def first_arrival(rows: DataFrame, key: str = "id", order: str = "seq") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order``.

    The later copy loses even when its values or event time differ.
    """
    others = [c for c in rows.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    picked = rows.groupBy(key).agg(best)
    return picked.select(F.col(f"_first.{order}").alias(order), F.col(key),
                         *[F.col(f"_first.{c}").alias(c) for c in others])


def new_transactions(rows: DataFrame, ledger: DataFrame, key: str = "id") -> DataFrame:
    """Rows whose ``key`` the ledger does not hold; stored ids never expire."""
    return rows.join(ledger.select(key), key, "left_anti")


def first_new_keys(ledger_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """(id, seq) of each id's first accepted record, for ids not yet stored."""
    firsts = ledger_rows.groupBy("id").agg(F.min("seq").alias("seq"))
    return new_transactions(firsts, ledger)


def receipts(ledger_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audit line per accepted record: inserted for the stored first arrival.

    ``line`` is the merchant padded to ten characters, a pound sign and the
    amount with two decimals padded to six, as the ingest log prints it.
    """
    return receipts_for(ledger_rows, first_new_keys(ledger_rows, ledger))


def receipt_line() -> Column:
    """Merchant padded to at least ten characters, a pound sign, the amount padded to six."""
    return F.format_string("%-10s £%6s", F.col("merchant"), F.col("amount").cast("string"))


def receipts_for(ledger_rows: DataFrame, inserted_keys: DataFrame) -> DataFrame:
    """Receipts given the (id, seq) pairs that are stored; every other record is a duplicate."""
    marked = inserted_keys.select("id", "seq", F.lit(True).alias("_inserted"))
    joined = ledger_rows.join(marked, ["id", "seq"], "left")
    status = F.when(F.col("_inserted"), "inserted").otherwise("duplicate")
    return joined.select("seq", "id", status.alias("status"), receipt_line().alias("line"))


def outcome_counts(checked: DataFrame, receipt_rows: DataFrame) -> DataFrame:
    """Records per outcome: inserted, duplicate and each reject reason, zeros kept."""
    spark = checked.sparkSession
    outcomes = spark.createDataFrame(
        [(o, i) for i, o in enumerate(schemas.ACCEPT_STATUSES + schemas.REJECT_REASONS)],
        "outcome string, _order int")
    counted = (rejected(checked).select(F.col("reject_reason").alias("outcome"))
               .unionByName(receipt_rows.select(F.col("status").alias("outcome")))
               .groupBy("outcome").agg(F.count(F.lit(1)).alias("records")))
    return (F.broadcast(outcomes).join(counted, "outcome", "left")
            .select("outcome", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def outcome_counts_one_pass(checked: DataFrame, ledger: DataFrame) -> DataFrame:
    """Records per outcome from a single pass over the checked log.

    Rows are grouped by their id when accepted (rejects share one null group,
    which map-side combining reduces to a row per partition).  An accepted id
    contributes one ``inserted`` when the ledger lacks it, and its other copies
    are ``duplicate``; the ledger is probed once per distinct id.
    """
    key = F.when(F.col("reject_reason").isNull(), F.col("id"))
    grouped = checked.groupBy(key.alias("id")).agg(
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("_accepted"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in schemas.REJECT_REASONS])
    stored = ledger.select("id", F.lit(True).alias("_stored"))
    marked = grouped.join(stored, "id", "left")
    new = F.col("id").isNotNull() & F.col("_stored").isNull()
    totals = marked.agg(
        F.count(F.when(new, 1)).alias("inserted"),
        (F.sum("_accepted") - F.count(F.when(new, 1))).alias("duplicate"),
        *[F.sum(r).alias(r) for r in schemas.REJECT_REASONS])
    outcomes = schemas.ACCEPT_STATUSES + schemas.REJECT_REASONS
    entries = [F.struct(F.lit(o).alias("outcome"), F.coalesce(F.col(o), F.lit(0)).cast("bigint").alias("records"))
               for o in outcomes]
    return totals.select(F.explode(F.array(*entries)).alias("_o")).select("_o.outcome", "_o.records")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected records with their envelope unchanged and the reason."""
    return rejected(checked).select(*_ENVELOPE_COLUMNS, "reject_reason")


def redelivery_conflicts(ledger_rows: DataFrame) -> DataFrame:
    """Ids accepted more than once with differing values (raw ignored).

    Two grouped passes, both combined map-side: versions per (id, values), then
    per id.  Null values group together, so nulls count as equal.
    """
    versions = ledger_rows.groupBy("id", *_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("seq").alias("_first_seq"))
    per_id = versions.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("_first_seq").alias("first_seq"))
    return per_id.filter(F.col("versions") >= 2)


def late_arrivals(rows: DataFrame, allowance: str = "10 minutes",
                  block_size: int = 1 << 20) -> DataFrame:
    """Records whose ``ts`` is more than ``allowance`` behind the largest earlier ``ts``.

    "Earlier" is log order (``seq``) over all records.  The running maximum is a
    blocked prefix scan: rows are cut into ``seq`` blocks, each block's maximum
    is carried forward over the small table of blocks, and the within-block
    running maximum is a window partitioned by block.  No step holds more than
    one block.
    """
    limit = parse_duration_micros(allowance)
    blocked = rows.select("seq", "id", "ts", F.floor(F.col("seq") / block_size).alias("_block"))
    block_max = blocked.groupBy("_block").agg(F.max("ts").alias("_block_max"))
    carried = block_max.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"))
    inside = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("_inside", F.max("ts").over(inside)).join(carried, "_block")
    prior = F.greatest(F.col("_inside"), F.col("_carried"))
    behind = F.unix_micros(prior) - F.unix_micros(F.col("ts"))
    return (scanned.select("seq", "id", "ts", prior.alias("max_prior_ts"), behind.alias("behind_us"))
            .filter(F.col("behind_us") > limit))


def reject_rate_by_shard_day(checked: DataFrame) -> DataFrame:
    """Records and rejects per shard and UTC arrival day."""
    grouped = checked.groupBy("shard_id", utc_day(F.col("arrival_ts")).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("reject_reason")).alias("rejected"))
    return grouped.select(
        "shard_id", "arrival_date", "records",
        (F.col("records") - F.col("rejected")).alias("accepted"), "rejected",
        (F.col("rejected").cast("double") / F.col("records").cast("double")).alias("reject_share"))


def arrival_lag_quantiles(checked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag (seconds) per UTC arrival day.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side, with
    rank error 1/accuracy; the result is always a lag that occurred.
    """
    rows = accepted(checked).select(
        utc_day(F.col("arrival_ts")).alias("arrival_date"),
        ((F.unix_micros("arrival_ts") - F.unix_micros("ts")) / 1e6).alias("lag_s"))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "arrival_date", "records",
        F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))
