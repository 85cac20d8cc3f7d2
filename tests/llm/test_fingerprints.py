"""Fingerprints follow edits, and the block tables find every near pair."""

import hashlib
import random

import xxhash

from pennyflow.llm.fingerprints import BITS, compare_edited, simhash, within_radius


def test_edits_and_neighbours(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{draw.randrange(3000)}" for _ in range(120))) for i in range(0, 60, 2)]
    rows += [(101, None), (102, ""), (103, "ab"), (104, "🙂 é x"), (None, "no id here")]
    found = {r["doc_id"]: r for r in compare_edited(spark.createDataFrame([(*r, "clash") for r in rows],
                                                                           "doc_id long, text string, order string")).collect()}
    assert len(found) == len(rows)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0), reverse=True)
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        row = found[doc]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["edited_fingerprint"] == simhash(edited)
        same = BITS - (int(simhash(text), 16) ^ int(simhash(after), 16)).bit_count()
        assert row["near_next"] == same / BITS
        if len(text) > 100 and len(after) > 100:
            assert row["near_edited"] > row["near_next"]


def test_single_row_and_empty_table(spark):
    one = compare_edited(spark.createDataFrame([(1, "abc def")], "doc_id long, text string")).collect()
    assert [(r["n_chars"], r["near_next"]) for r in one] == [(7, 1.0)]
    assert compare_edited(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_block_tables_find_all_pairs_within_the_radius(spark):
    draw, values = random.Random(4), set()
    for _ in range(20):
        base = draw.getrandbits(BITS)
        for _ in range(8):
            near = base
            for bit in draw.sample(range(BITS), draw.randrange(5)):
                near ^= 1 << bit
            values.add(near)
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    frame = spark.createDataFrame([(f"{v:0{BITS // 4}x}",) for v in [*values, *values]] + [(None,)], "fingerprint string")
    found = within_radius(frame, 3).collect()
    assert len(found) == len(want) and {(int(r["a"], 16), int(r["b"], 16)) for r in found} == want


def test_every_bit_is_a_weighted_vote():
    def bits(term):
        halves = xxhash.xxh3_128(term).digest()
        more = b""
        for i in (0, 8):
            mixed = int.from_bytes(halves[i:i + 8], "little") * 0x9E3779B97F4A7C15 % 2 ** 64 >> 17
            more += (mixed * 0xC2B2AE3D27D4EB4F % 2 ** 64).to_bytes(8, "little")
        return f"{int.from_bytes(halves + more, 'big'):0{BITS}b}"

    draw = random.Random(5)
    for size in (1, 2, 3, 40, 700):
        words = [f"w{draw.randrange(90)}".encode() for _ in range(size)]
        terms = [(bits(word), 1) for word in words] + [(bits(a + b" " + b), 2) for a, b in zip(words, words[1:])]
        votes = [sum(weight if term[i] == "1" else -weight for term, weight in terms) for i in range(BITS)]
        want = "".join("1" if vote > 0 else "0" for vote in votes)
        assert int(simhash(b"  ".join(words).decode()), 16) == int(want, 2)
