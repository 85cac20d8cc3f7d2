"""Misspelt merchants against the edit distance to every directory entry."""

import random

from pennyflow.operators.merchant_match import misspelt_merchants, strip_marks


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_equals_the_comparison_with_every_entry(spark):
    """All names are made up for the test."""
    rng = random.Random(2)
    entries = sorted({" ".join("".join(rng.choice("abcé ") for _ in range(rng.randint(1, 9))).split()) for _ in range(60)} - {""})
    entries += ["Lark Cabs", "Lark Cats", "x" * 3000, "\u0301"]
    names = []
    for entry in entries * 4:
        name = list(entry.lower())
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(name) + 1)
            name[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice("abcé")])
        names.append(" ".join("".join(name).split()))
    names += ["lark cabz", "lark", "y" * 5000, "", None]
    directory = spark.createDataFrame([(e, f"c{i % 5}" if i % 7 else None, "clash") for i, e in enumerate(entries)],
                                      "merchant string, category string, size string")
    categories = {e: f"c{i % 5}" if i % 7 else None for i, e in enumerate(entries)}
    want = {}
    for name in names:
        bare = strip_marks(name or "")
        near = [(distance(bare, strip_marks(e.lower())), e.lower(), e) for e in entries
                if bare and strip_marks(e.lower()) and abs(len(bare) - len(e)) < 4]
        edits, _, entry = min([n for n in near if 0 < n[0] <= 2], default=(None, None, None))
        want[name] = (entry, categories.get(entry), edits)
    keys = spark.createDataFrame([(n, 1) for n in names], "merchant_key string, size int")
    got = misspelt_merchants(keys, directory).collect()
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want
    assert misspelt_merchants(keys.limit(0), directory).count() == 0
