"""Packing: tokens against the tokenizer, places against the rules of a sequence."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pennyflow.llm.packing import load_encoder, pack, pack_documents, plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "one two", "one two", "<|endoftext|> is plain text <|endoftext|>", "tabs\t\tand  spaces \n\n end ",
         "naïve café 中文字 🙂 I'm they'll 12345", "word " * 700, "x" * 3000, "\x00\x85  odd 　 spaces"]


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_ids_equal_the_tokenizers(spark):
    encode, tokenizer = load_encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    letters = random.Random(3)
    texts = [t for t in TEXTS if t] + ["".join(chr(letters.choice((letters.randrange(32, 127), letters.randrange(160, 0x3000))))
                                               for _ in range(60)) for _ in range(300)]
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_cover_documents_and_sequences_have_no_gaps(spark):
    capacity, tokenizer = 64, Tokenizer.from_file(TOKENIZER)
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, offset string")
    rows = pack_documents(documents, TOKENIZER, capacity).collect()
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        assert sum(p["length"] for p in pieces) == len(ids)
        assert all(p["length"] == capacity for p in pieces[1:])
        for p in pieces:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
    check_sequences(rows, capacity)


def test_as_few_sequences_as_best_fit(spark):
    draw = random.Random(5)
    lengths = [min(100, int(draw.expovariate(1 / 30)) + 1) for _ in range(3000)] + [34] * 1500
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long")
    gaps = []
    for length in sorted(lengths, reverse=True):
        fit = [g for g in gaps if g >= length]
        if fit:
            gaps.remove(min(fit))
        gaps.append((min(fit) if fit else 100) - length)
    rows = pack(pieces, 100).collect()
    assert len(rows) == len(lengths)
    assert check_sequences(rows, 100) == len(gaps)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0
    assert plan({}, 10) == []


def test_very_long_white_space(spark):
    encode, tokenizer = load_encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000, "end" + " \t\n " * 500_000 + "<|endoftext|>"]
    for text in texts:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
    documents = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    sizes = {r[0]: r[1] for r in pack_documents(documents).groupBy("doc_id").sum("length").collect()}
    assert sizes == {i: len(encode(t)) + 1 for i, t in enumerate(texts)}
