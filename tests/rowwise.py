"""Row-at-a-time restatement of the ingest rules, used only as a test oracle.

It shares no code with the Spark implementation: base64 and JSON come from the
Python standard library, and every rule is written out directly.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

REQUIRED = ["id", "merchant", "amount", "currency", "timestamp", "channel", "card_last4"]
_B64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")
_NUMERIC = re.compile(r"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*")
_ISO = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?"
                  r"(Z|[+-]\d{2}(?::?\d{2})?)?")
_LIMIT = Decimal("9999999999999999.99")


def decode(data: bytes | None) -> str | None:
    if data is None:
        return None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    compact = re.sub(r"[ \t\r\n]", "", text)
    if _B64.fullmatch(compact):
        try:
            raw = base64.b64decode(compact + "=" * (-len(compact) % 4), validate=True)
            decoded = raw.decode("utf-8")
            if decoded.lstrip().startswith("{"):
                return decoded
        except (binascii.Error, UnicodeDecodeError, ValueError):
            pass
    return text


def _no_constants(name):
    raise ValueError(name)


def parse(payload: str):
    return json.loads(payload, parse_float=Decimal, parse_constant=_no_constants)


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, Decimal)):
        return str(value)
    return json.dumps(value, separators=(",", ":"), default=str)


def amount(value) -> Decimal | None:
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, Decimal)):
        number = Decimal(value)
    elif isinstance(value, str) and _NUMERIC.fullmatch(value):
        number = Decimal(value.strip())
    else:
        return None
    try:
        rounded = number.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return rounded if abs(rounded) <= _LIMIT else None


def timestamp(value) -> dt.datetime | None:
    if not isinstance(value, str):
        return None
    m = _ISO.fullmatch(value)
    if not m:
        return None
    date, hh, mm, ss, frac, zone = m.groups()
    try:
        y, mo, d = (int(x) for x in date.split("-"))
        micros = int((frac or "0").ljust(6, "0")[:6])
        t = dt.datetime(y, mo, d, int(hh), int(mm), int(ss or 0), micros)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        digits = zone[1:].replace(":", "")
        offset = sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
    return (t - offset).replace(tzinfo=dt.timezone.utc)


def _empty_location(value) -> bool:
    if value is None or value == "" or value == [] or value is False:
        return True
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool) and value == 0


def check(data: bytes | None):
    """(reject_reason, ledger values dict or None) for one log record."""
    payload = decode(data)
    if payload is None:
        return "bad_encoding", None
    try:
        doc = parse(payload)
    except ValueError:
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if any(k not in doc for k in REQUIRED):
        return "missing_key", None
    loc = doc.get("location")
    if "location" in doc and not isinstance(loc, dict) and not _empty_location(loc):
        return "bad_location", None
    if doc["id"] is None:
        return "null_id", None
    value = amount(doc["amount"])
    if value is None:
        return "bad_amount", None
    ts = timestamp(doc["timestamp"])
    if ts is None:
        return "bad_timestamp", None
    row = {
        "id": _text(doc["id"]), "merchant": _text(doc["merchant"]),
        "category_hint": _text(doc.get("category_hint")), "amount": value,
        "currency": _text(doc["currency"]), "ts": ts,
        "location_country": _text(loc.get("country")) if isinstance(loc, dict) else None,
        "channel": _text(doc["channel"]), "card_last4": _text(doc["card_last4"]), "raw": payload,
    }
    return None, row
