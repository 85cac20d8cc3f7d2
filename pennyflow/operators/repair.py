"""Repairs rejected log records that still hold a whole transaction.

A record is read in a few ways that producers are known to spoil it: a byte-order mark,
UTF-16 or Latin-1 text, an array around the object, text after it, or a dictionary as
Python prints it.  Each reading goes through the ingest's own strict checks, and the
first that passes counts.  Nothing is guessed: a record that is cut short, lacks a key
or has a bad value stays rejected.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pennyflow import schemas
from pennyflow.operators import ingest

_WHITE_SPACE = r"[ \t\r\n]"


def _printed_as_json(text: str | None) -> str | None:
    """JSON of a dictionary that is written just as Python prints it, else null."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
        if isinstance(value, dict) and repr(value) == text.strip():
            return json.dumps(value, ensure_ascii=False, allow_nan=False)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        pass
    return None


@F.pandas_udf(StringType())
def printed_as_json(texts: pd.Series) -> pd.Series:
    return texts.map(_printed_as_json)


def _utf16(data: Column) -> Column:
    """``data`` as UTF-16LE text, or null where it isn't any.

    Half pairs are looked for first, because decoding them would fail the job.
    """
    units = F.regexp_extract_all(F.hex(data), F.lit("...."), F.lit(0))
    kinds = F.array_join(F.transform(units, lambda u: F.when(u.substr(3, 2).between("D8", "DB"), "H")
                                     .when(u.substr(3, 2).between("DC", "DF"), "L").otherwise(".")), "")
    whole = (F.octet_length(data) % 2 == 0) & ~kinds.rlike("H(?!L)|(?<!H)L")
    return F.when(whole, F.decode(data, "UTF-16LE"))


def readings(data: str = "data") -> list[Column]:
    """Ways to read the bytes of column ``data`` (base64 undone), in the order they are tried."""
    raw = F.col(data)
    text = F.try_validate_utf8(raw.cast("string"))
    mark = F.regexp_extract(F.hex(raw), "^(?:20|09|0A|0D)*+FFFE", 0)
    marked = F.when(mark != "", F.substring(raw, F.length(mark) / 2 + 1, F.octet_length(raw)))
    inside = F.regexp_extract(text, rf"(?s)^{_WHITE_SPACE}*+\[(.*)\]{_WHITE_SPACE}*$", 1)
    opened = F.when(text.rlike(rf"^{_WHITE_SPACE}*+\{{"), text)
    return [
        F.try_validate_utf8(marked.cast("string")),
        _utf16(marked),
        F.when(text.isNull(), F.decode(raw, "ISO-8859-1")),
        F.when(inside != "", inside),
        # The parser stops behind the object's end.
        F.to_json(F.try_parse_json(opened)),
        printed_as_json(F.when(opened.contains("'"), opened)),
    ]


def repaired_records(rejects: DataFrame) -> DataFrame:
    """Ledger rows, led by ``seq``, of the rejected records that one reading repairs.

    ``rejects`` has ``seq`` and ``data``; other columns are ignored.  ``raw`` is the repaired object as JSON.
    """
    compact = F.regexp_replace(F.try_validate_utf8(F.col("data").cast("string")), _WHITE_SPACE, "")
    plain = rejects.select("seq", F.coalesce(F.when(compact.rlike("^[A-Za-z0-9+/]+={0,2}$"),
                                                    F.try_to_binary(compact, F.lit("base64"))), "data").alias("data"))
    tried = (plain.select("seq", F.array(*readings()).alias("texts"))
             .select("seq", F.posexplode("texts").alias("reading", "text")).where("text is not null")
             .select("seq", "reading", F.col("text").cast("binary").alias("data")))
    passed = ingest.accepted(ingest.check_payloads(tried))
    first = passed.groupBy("seq").agg(F.min(F.struct("reading", *schemas.LEDGER_COLUMNS)).alias("first"))
    return first.select("seq", *[F.col(f"first.{c}").alias(c) for c in schemas.LEDGER_COLUMNS])
