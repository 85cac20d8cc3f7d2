"""Decode, validate and project, checked against the row-at-a-time oracle."""

import base64
import os
import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tablefolders import tables
from pennyflow import schemas
from pennyflow.operators import ingest
from pennyflow.sources.tables import read_log
import rowwise

BASE = {"id": "t1", "merchant": "m", "category_hint": "dining", "amount": 12.5, "currency": "GBP",
        "timestamp": "2024-01-01T10:00:00.123456+00:00", "location": {"country": "GB"},
        "channel": "online", "card_last4": "0042"}


def _with(**changes):
    record = dict(BASE)
    for key, value in changes.items():
        if value is KeyError:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


def _b64(text):
    return base64.b64encode(text.encode()).decode()


# Each case: (bytes of the log record, expected reject reason).  The records are
# made up for the test, many of them deliberately damaged.
CASES = [
    (_with().encode(), None),
    (_b64(_with()).encode(), None),
    (base64.encodebytes(_with().encode()), None),
    (_b64("  \n" + _with()).encode(), None),
    (_with(category_hint=KeyError, location=KeyError).encode(), None),
    (_with(location=None).encode(), None),
    (_with(location={}).encode(), None),
    (_with(location="").encode(), None),
    (_with(location=[]).encode(), None),
    (_with(location=0).encode(), None),
    (_with(location=False).encode(), None),
    (_with(app_version="4.1").encode(), None),
    (_with(merchant=None).encode(), None),
    (_with(card_last4=4821).encode(), None),
    (_with(amount="12.50").encode(), None),
    (_with(amount=-5).encode(), None),
    (_with(timestamp="2024-01-01T11:00:00+01:00").encode(), None),
    (_with(timestamp="2024-01-01T10:00:00Z").encode(), None),
    (_with(timestamp="2024-01-01T10:00:00").encode(), None),
    (b"\xff\xfe{}", "bad_encoding"),
    (b"", "bad_json"),
    (_with()[:20].encode(), "bad_json"),
    (_with().replace('"', "'").encode(), "bad_json"),
    (("[" + _with() + "]").encode(), "bad_json"),
    ((_with() + " junk").encode(), "bad_json"),
    ((_with() + "]").encode(), "bad_json"),
    ((_with() + ",0]").encode(), "bad_json"),
    ((_with() + _with()).encode(), "bad_json"),
    (_b64("hello").encode(), "bad_json"),
    (_with().replace("12.5", "NaN").encode(), "bad_json"),
    (_with(amount=KeyError).encode(), "missing_key"),
    (_with(location="GB").encode(), "bad_location"),
    (_with(location=[1]).encode(), "bad_location"),
    (_with(id=None).encode(), "null_id"),
    (_with(amount="abc").encode(), "bad_amount"),
    (_with(amount="1,234.5").encode(), "bad_amount"),
    (_with().replace("12.5", "1e30").encode(), "bad_amount"),
    (_with(amount=None).encode(), "bad_amount"),
    (_with(amount=True).encode(), "bad_amount"),
    (_with(timestamp="18:15:22").encode(), "bad_timestamp"),
    (_with(timestamp="01/02/2024 10:00").encode(), "bad_timestamp"),
    (_with(timestamp="").encode(), "bad_timestamp"),
    (_with(timestamp=None).encode(), "bad_timestamp"),
    (_with(timestamp="2024-02-30T10:00:00+00:00").encode(), "bad_timestamp"),
]


def _envelopes(spark, payloads):
    rows = [(i, "shard-0", "t1", dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc), p)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_payload_cases(spark):
    checked = ingest.check_payloads(_envelopes(spark, [c[0] for c in CASES]))
    got = {r["seq"]: r["reject_reason"] for r in checked.select("seq", "reject_reason").collect()}
    for i, (data, expected) in enumerate(CASES):
        assert got[i] == expected, (data[:80], got[i], expected)
        assert rowwise.check(data)[0] == expected, data[:80]


def test_projected_values(spark):
    payloads = [_with(amount=1.005).encode(), _with(amount="12.50").encode(), _with(amount=-5).encode(),
                _with(timestamp="2024-01-01T11:00:00+01:00").encode(), _with(card_last4=4821).encode(),
                _with(location={}).encode(), _with(merchant="  Lark  Cabs ").encode()]
    rows = {r["seq"]: r for r in ingest.to_ledger(ingest.check_payloads(_envelopes(spark, payloads))).collect()}
    assert rows[0]["amount"] == Decimal("1.01")
    assert rows[1]["amount"] == Decimal("12.50")
    assert rows[2]["amount"] == Decimal("-5.00")
    assert rows[3]["ts"].replace(tzinfo=None) == dt.datetime(2024, 1, 1, 10, 0)
    assert rows[4]["card_last4"] == "4821"
    assert rows[5]["location_country"] is None
    assert rows[6]["merchant"] == "  Lark  Cabs "
    assert rows[0]["raw"] == payloads[0].decode()
    assert rows[0]["ts"].microsecond == 123456


def _log_rows(folder):
    return pq.read_table(f"{folder}/log_records.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_whole_log_matches_rowwise(spark, scale):
    folder = tables(scale)
    if not os.path.exists(folder):
        pytest.skip(f"no {scale} tables")
    expected = {}
    for rec in _log_rows(folder):
        reason, row = rowwise.check(rec["data"])
        expected[rec["seq"]] = (reason, row)
    checked = ingest.check_payloads(read_log(spark, folder))
    got = {r["seq"]: r.asDict() for r in checked.drop("data", "shard_id", "arrival_ts").collect()}
    assert set(got) == set(expected)
    for seq, (reason, row) in expected.items():
        assert got[seq]["reject_reason"] == reason, (seq, got[seq]["payload"], reason)
        if row is not None:
            for key, value in row.items():
                have = got[seq][key]
                if key == "ts":
                    have = have.replace(tzinfo=dt.timezone.utc)
                assert have == value, (seq, key, have, value)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outcome_counts_one_pass_equal_receipt_counts(spark, scale):
    folder = tables(scale)
    if not os.path.exists(folder):
        pytest.skip(f"no {scale} tables")
    from pennyflow.sources.tables import read_ledger_table
    checked = ingest.check_payloads(read_log(spark, folder))
    ledger = read_ledger_table(spark, folder)
    slow = ingest.outcome_counts(checked, ingest.receipts(ingest.to_ledger(checked), ledger))
    fast = ingest.outcome_counts_one_pass(checked, ledger)
    assert sorted(map(tuple, slow.collect())) == sorted(map(tuple, fast.collect()))
    assert sum(r["records"] for r in fast.collect()) == read_log(spark, folder).count()
