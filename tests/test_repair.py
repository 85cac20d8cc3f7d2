"""Rejected records read in other ways.  All records are made up or spoilt for the test."""

import base64
import json

from pyspark.sql import functions as F

from pennyflow.operators import ingest
from pennyflow.operators.repair import repaired_records
from pennyflow.plans.ingest_jobs import replay_quarantine
from pennyflow.sources.tables import read_ledger_table, read_log
from tablefolders import tables

GOOD = {"id": "a", "merchant": "Café \U0001f600 O'Neil", "amount": 5.25, "currency": "GBP", "timestamp": "2024-03-01T10:00:00+00:00",
        "location": {"country": "GB"}, "channel": "online", "card_last4": "1111", "vip": None, "new": True}
PLAIN = GOOD | {"merchant": "Café"}
TEXT = json.dumps(GOOD, ensure_ascii=False)

REPAIRED = {
    "mark": b" \n\xff\xfe" + TEXT.encode(), "utf-16": b"\xff\xfe" + TEXT.encode("utf-16-le"),
    "latin": json.dumps(PLAIN, ensure_ascii=False).encode("latin-1"), "array": f" [ {TEXT} ]\n".encode(),
    "behind": f"{TEXT}]".encode(), "twice": f"{TEXT}{TEXT}".encode(), "printed": str(GOOD).encode(),
    "wrapped": base64.encodebytes(str(GOOD).encode()), "wrapped latin": base64.b64encode(json.dumps(PLAIN, ensure_ascii=False).encode("latin-1")),
}
LOST = {
    "cut": TEXT[:-5].encode(), "two": f"[{TEXT}, {TEXT}]".encode(), "empty": b"", "word": b"hello", "null": None, "mark only": b"\xff\xfe",
    "half pair": b"\xff\xfe" + TEXT.encode("utf-16-le") + b"\x00\xd8", "odd": b"\xff\xfe" + TEXT.encode("utf-16-le") + b"\x00",
    "not a number": TEXT.replace("5.25", "NaN").encode(), "printed nan": str(GOOD).replace("5.25", "nan").encode(),
    "call": str(GOOD).replace("5.25", "int(5)").encode(), "no key": str({k: v for k, v in GOOD.items() if k != "amount"}).encode(),
    "deep": b"{'a': " * 5000, "bad amount": f"[{TEXT}]".replace("5.25", '"abc"').encode(),
}


def test_readings(spark):
    cases = list((REPAIRED | LOST).items())
    log = spark.createDataFrame([(i, "s", "k", None, bytearray(data) if data is not None else None) for i, (_, data) in enumerate(cases)],
                                "seq long, shard_id string, partition_key string, arrival_ts timestamp, data binary")
    assert ingest.accepted(ingest.check_payloads(log)).count() == 0
    rows = {cases[r["seq"]][0]: r for r in repaired_records(log).collect()}
    assert set(rows) == set(REPAIRED)
    for name, row in rows.items():
        assert json.loads(row["raw"]) == (PLAIN if "latin" in name else GOOD), name
        assert row["id"] == "a" and str(row["amount"]) == "5.25" and row["location_country"] == "GB"


def test_repaired_ids_are_new_and_added_once(spark, tmp_path):
    folder, root = tables("sf0.01"), str(tmp_path)
    added = replay_quarantine(spark, folder, root).collect()
    ids = {r["id"] for r in added}
    assert added and len(ids) == len(added)
    checked = ingest.check_payloads(read_log(spark, folder)).select("seq", "id", "reject_reason").collect()
    assert not ids & {r["id"] for r in checked if r["reject_reason"] is None}
    assert not ids & {r["id"] for r in read_ledger_table(spark, folder).select("id").collect()}
    assert {r["seq"] for r in added} <= {r["seq"] for r in checked if r["reject_reason"]}
    left = spark.read.parquet(f"{root}/quarantine")
    assert left.count() and left.join(spark.createDataFrame([(r["seq"],) for r in added], "seq long"), "seq").count() == 0
    assert replay_quarantine(spark, folder, root).count() == 0
    assert spark.read.parquet(f"{root}/ledger").where(F.col("id").isin(list(ids))).count() == len(ids)
