"""Aligned tokens against a walk over the bytes of every text."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from pennyflow.llm.alignment import align, compare_tokenizers, overlap_groups, rate_links
from pennyflow.llm.packing import byte_level_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["", None, "one two", "one two", "<|endoftext|> and <s> are <0x41> plain text", "tabs\t\tand  spaces \n\n end ",
         "naïve café 中文字 🙂 I'm they'll 12345", "a word " * 3000, "x" * 3000, "\x00\x85  odd 　 spaces", " ", "a lower ▁ block",
         "1234567890" * 500, "é", " " * 1_000_000, "donaudampfschiffahrtsgesellschaft " * 20]


def by_hand(text):
    """(ids a, ids b, groups of both) from the offsets where both sides end a token."""
    a_tokens, model = byte_level_tokens(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    tokenizer = Tokenizer.from_file(FILES[0])
    tokenizer.encode_special_tokens = True
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = model.encode(text) if text else []
    spelled = [model.id_to_piece(i) for i in b]
    b_parts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, spelled)]
    a_parts = [a_tokens[i] for i in a]
    if not b"".join(a_parts) == b"".join(b_parts) == (" " + (text or "")).encode():
        return [], [], []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, x, y = 0, 0, i, j
        while not left or left != right:
            if left <= right:
                left, i = left + len(a_parts[i]), i + 1
            else:
                right, j = right + len(b_parts[j]), j + 1
        groups.append((a[x:i], b[y:j]))
    return a, b, groups


def test_equals_the_walk_over_bytes(spark):
    rng = random.Random(1)
    words = "the cat naturalisation überall 2024 , . \n \t 中文 don't misspeling antidisestablishment 🙂".split(" ")
    texts = TEXTS + ["".join(rng.choice(words) + rng.choice(["", " ", "  "]) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    documents = spark.createDataFrame([(None if i == 3 else i // 2, t, 5, "clash") for i, t in enumerate(texts)],
                                      "doc_id long, text string, n_a int, links string").repartition(3)
    sizes = len(byte_level_tokens(FILES[0])), 32000
    got = defaultdict(list)
    for row in rate_links(align(documents, *FILES), *sizes).collect():
        got[row["doc_id"]].append((row["n_a"], row["n_b"], row["n_groups"], row["groups"], row["n_best"], row["count_sum"]))
    found = [by_hand(t) for t in texts]
    counts = Counter((x[-1], y[-1]) for _, _, groups in found for x, y in groups)
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    want = defaultdict(list)
    for i, (a, b, groups) in enumerate(found):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want[None if i == 3 else i // 2].append((len(a), len(b), len(groups), text, sum(counts[p] == best[p[1]] for p in links),
                                                 sum(counts[p] for p in links)))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert sum(1 for a, _, _ in found if not a) >= 3


def test_long_chains_of_overlaps():
    for size in (1, 2, 5, 1000):
        a, b = np.append(np.arange(2, 2 * size, 2), 2 * size), np.append(np.arange(1, 2 * size, 2), 2 * size)
        a_last, b_last = overlap_groups(a, b)
        assert (a_last.tolist(), b_last.tolist()) == ([size - 1], [size])


def test_empty_table(spark):
    assert compare_tokenizers(spark.createDataFrame([], "doc_id long, text string")).count() == 0
