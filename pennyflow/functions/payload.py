"""Column expressions that turn log bytes into checked transaction values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and works the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes a producer may wrap base64 output with; they are dropped before decoding.
_WRAP_WHITESPACE = "[ \\t\\r\\n]"
# Standard base64 alphabet, padding optional.
_BASE64_BODY = "^[A-Za-z0-9+/]*={0,2}$"
# Text whose first character other than white space opens a JSON object.
_OPENS_OBJECT = "(?U)^\\s*\\{"
# JSON white space before the first token of a document.
_JSON_LEADING_OBJECT = "^[ \\t\\r\\n]*\\{"
# Numeric text accepted for an amount given as a string, such as "12.50".
_NUMERIC_TEXT = "^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"
# ISO-8601 date-time with a yyyy-MM-dd date; fraction and offset optional.
_ISO_DATE_TIME = ("^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?"
                  "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")
_HAS_OFFSET = "(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_NO_SECONDS = "^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])"
# Largest magnitude a decimal(18,2) holds.
_MAX_AMOUNT = "9999999999999999.99"
_NUMERIC_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def decode_payload_columns(df: DataFrame, data: str = "data", out: str = "payload") -> DataFrame:
    """Adds ``out``: the payload text of the log bytes in column ``data``.

    White space bytes are removed; if the rest is standard base64 whose decoding
    is UTF-8 text opening a JSON object, that decoded text is the payload.
    Otherwise the bytes themselves, when they are valid UTF-8. Otherwise null.
    Each step is its own projection, so no step is evaluated twice.
    """
    keep = [F.col(c) for c in df.columns]
    step = df.select(*keep, F.try_validate_utf8(F.col(data).cast("string")).alias("_as_text"))
    step = step.select(*keep, "_as_text",
                       F.regexp_replace("_as_text", _WRAP_WHITESPACE, "").alias("_compact"))
    # Only text in the alphabet is decoded, as each failed attempt costs an exception.
    step = step.select(*keep, "_as_text", F.when(F.col("_compact").rlike(_BASE64_BODY), F.col("_compact")).alias("_base64"))
    step = step.select(*keep, "_as_text", F.try_validate_utf8(F.try_to_binary(F.col("_base64"), F.lit("base64"))
                                                              .cast("string")).alias("_decoded"))
    use_decoded = F.col("_decoded").rlike(_OPENS_OBJECT)
    return step.select(*keep, F.when(use_decoded, F.col("_decoded")).otherwise(F.col("_as_text")).alias(out))


def single_json_object(payload: Column, parsed: Column, digest: Column) -> Column:
    """True when ``payload`` is exactly one strict JSON object.

    ``parsed`` is ``try_parse_json(payload)``, which refuses single quotes, NaN
    and cut-short text but reads past trailing content.  The marker test wraps
    the payload in an array followed by ``digest`` (``md5(payload)``): only a
    payload that is one complete JSON value leaves the digest as the array's
    second element.
    """
    wrapped = F.concat(F.lit("["), payload, F.lit(',"'), digest, F.lit('"]'))
    one_value = F.get_json_object(wrapped, "$[1]").eqNullSafe(digest)
    return (F.coalesce(payload.rlike(_JSON_LEADING_OBJECT), F.lit(False))
            & parsed.isNotNull() & one_value)


def field(parsed: Column, key: str) -> Column:
    """The variant value of top-level ``key``; SQL null when the key is absent."""
    return F.try_variant_get(parsed, f"$.{key}", "variant")


def variant_type(value: Column) -> Column:
    """Type name of a variant value, such as OBJECT<...>, STRING or BIGINT."""
    return F.schema_of_variant(value)


def as_text(value: Column) -> Column:
    """A JSON value as text: strings as they are, other values as JSON text, null as null."""
    return F.try_variant_get(value, "$", "string")


def is_number(value_type: Column) -> Column:
    return value_type.isin(*_NUMERIC_VARIANT_TYPES) | value_type.startswith("DECIMAL")


def location_is_acceptable(location: Column, kind: Column) -> Column:
    """An absent location, an object, or an empty value: null, "", [], 0, false.

    ``kind`` is ``variant_type(location)``.
    """
    empty = (
        F.is_variant_null(location)
        | ((kind == "STRING") & (F.try_variant_get(location, "$", "string") == ""))
        | (kind.startswith("ARRAY") & F.try_variant_get(location, "$[0]", "variant").isNull())
        | ((kind == "BOOLEAN") & ~F.try_variant_get(location, "$", "boolean"))
        | (is_number(kind) & (F.try_variant_get(location, "$", "double") == 0))
    )
    return location.isNull() | kind.startswith("OBJECT") | F.coalesce(empty, F.lit(False))


def amount_wide(kind: Column, text: Column) -> Column:
    """The amount rounded half up to two decimals from its decimal text, as decimal(38,2).

    ``kind`` and ``text`` are the variant type and text of the JSON value.
    Numbers and numeric text convert; anything else gives null.
    """
    usable = is_number(kind) | ((kind == "STRING") & F.coalesce(text.rlike(_NUMERIC_TEXT), F.lit(False)))
    return F.when(usable, F.trim(text).try_cast("decimal(38,2)"))


def amount_decimal(wide: Column) -> Column:
    """decimal(18,2) of ``amount_wide``; null beyond the ledger's range."""
    return F.when(F.abs(wide) <= F.lit(_MAX_AMOUNT).cast("decimal(18,2)"), wide.cast("decimal(18,2)"))


def timestamp_text(kind: Column, text: Column) -> Column:
    """Zoned ISO text of a well-formed date-time string value, else null.

    Seconds are added when missing and ``Z`` when there is no offset, so the
    text names one instant whatever the session time zone.
    """
    well_formed = (kind == "STRING") & F.coalesce(text.rlike(_ISO_DATE_TIME), F.lit(False))
    return F.when(well_formed, F.regexp_replace(text, _NO_SECONDS, "$1:00"))


def timestamp_value(zoned_text: Column) -> Column:
    """The instant named by ``timestamp_text`` output."""
    zoned = F.when(zoned_text.rlike(_HAS_OFFSET), zoned_text).otherwise(F.concat(zoned_text, F.lit("Z")))
    return zoned.try_cast("timestamp")
