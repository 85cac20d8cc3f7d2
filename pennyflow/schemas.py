"""Schemas of the four shapes a card transaction takes, plus side tables."""

from pyspark.sql import types as T

# Envelope: one record of the sharded transaction log.
ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

# Keys a wire record must carry; category_hint and location are optional.
REQUIRED_KEYS = ["id", "merchant", "amount", "currency", "timestamp", "channel", "card_last4"]

# Flat row of the lenient streaming parse (eight nullable columns).
FLAT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category_hint", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("card_last4", T.StringType()),
])
FLAT_COLUMNS = [f.name for f in FLAT.fields]

# Ledger row: the insert-only table of stored transactions, unique on id.
LEDGER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category_hint", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("location_country", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("card_last4", T.StringType()),
    T.StructField("raw", T.StringType()),
])
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

# Text columns of the ledger that cleaning tidies.
TEXT_COLUMNS = ["merchant", "category_hint", "currency", "location_country", "channel", "card_last4"]

# The spending categories, in their reporting order, and the fallback label.
CATEGORIES = ["groceries", "entertainment", "transport", "subscriptions", "dining"]
UNCATEGORIZED = "uncategorized"

# Reject reasons of strict validation, in the order they are checked.
REJECT_REASONS = ["bad_encoding", "bad_json", "missing_key", "bad_location",
                  "null_id", "bad_amount", "bad_timestamp"]
ACCEPT_STATUSES = ["inserted", "duplicate"]
