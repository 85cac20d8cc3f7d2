"""Fingerprints and groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from pennyflow.llm.common import connected_components
from pennyflow.llm.near_duplicates import keep_first, near_duplicates, near_links, simhash


def groups(links, nodes):
    """Smallest node reachable from each, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_bits_are_the_majority_of_shingle_hashes():
    words = "The cat\tsat on The cat sat".lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash("The cat\tsat on The cat sat") == signed(want)
    assert simhash("Ab") == signed(xxhash.xxh64_intdigest(b"ab", 42))
    assert simhash(None) == simhash(" \n") == 0
    assert simhash("É x y") != simhash("é x y")


@pytest.mark.parametrize("distance", [1, 2])
@pytest.mark.parametrize("largest", [0, 3, 64])
def test_links_connect_what_all_pairs_connect(spark, distance, largest):
    draw = random.Random(distance * 10 + largest)
    values = set()
    for _ in range(30):
        base = draw.getrandbits(64)
        values.add(base)
        for _ in range(8):
            near = base
            for bit in draw.sample(range(64), draw.randrange(4)):
                near ^= 1 << bit
            values.add(near)
    values = [signed(v) for v in values]
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [(r["a"], r["b"]) for r in near_links(frame, distance, largest=largest).collect()]
    assert groups(found, values) == groups(pairs, values)


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 180)}, 200: 200, 201: 200}


def test_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, text.replace("word150", "other")), (1, None), (4, ""), (2, "something else entirely"),
            (None, "no id")]
    documents = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, fingerprint string")
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows)
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[5] == group[3] == 3 and group[1] == group[4] == 1 and group[2] == 2 and group[None] is None
    marks = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    assert (group[9] == 3) == ((marks[9] ^ marks[3]).bit_count() <= 2)
    kept = keep_first(documents)
    assert kept.columns == documents.columns
    ids = sorted(str(r["doc_id"]) for r in kept.collect())
    assert ids == sorted(["1", "2", "3", "None"] + (["9"] if group[9] == 9 else []))
    assert near_duplicates(documents.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue")]
    rows = [(7, texts[0], "x"), (7, texts[1], "x"), (7, texts[1], "x"), (8, texts[1], "y"), (9, texts[2], "y")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string, text_hash string"))
    assert sorted(map(tuple, kept.collect())) == sorted({rows[0], rows[1], rows[4]})
