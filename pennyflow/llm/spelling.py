"""Grouping the spellings of words.

Two words are near if one inserted, deleted or replaced letter makes one from the other.  A
word whose near word is much more frequent is taken for a misspelling of that.

Near words are found through an index of grams of different lengths.  A dictionary holds
the grams that stand in many words; all others are rare.  From each of its places a word is
read up to the shortest gram that is rare, so a gram depends on its own letters alone, and
one edit can only affect the grams that cover it.  Counting these at every letter gives each
word a bound: a near word shares all but so many of its grams.  Both words therefore have a
common gram among their rarest ones, one more than their bounds, and only the lists of those
are merged.  What the lists give is verified by the edit distance.

No list holds more words than the limit of the dictionary.  A word that needs a frequent gram
for its bound (a short one, mostly) is compared with others of that kind by what is left
when each of its letters is deleted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed

#: Fewest letters of a word, and fewest times that it must occur.
LETTERS, OCCURRENCES = 6, 5
#: How many times as frequent as a misspelling the right form is.
FACTOR = 5
#: Letters of the shortest gram, and of the longest in the dictionary; marks of a word's ends count as letters.
SHORTEST, LONGEST = 2, 7
#: Words that a gram of the dictionary is in, at least, and the most grams in the dictionary.
FREQUENT, DICTIONARY = 100, 500_000
#: Different words or grams that a task counts before it passes them on.
HELD = 1 << 17


def _counted(batches: Iterator[pd.DataFrame], column: str, parts, names: list[str]) -> Iterator[pd.DataFrame]:
    """Counts what ``parts`` finds in each value, in a bounded table."""
    counts: Counter = Counter()
    for batch in batches:
        for value in batch[column].dropna():
            counts.update(parts(value))
            if len(counts) > HELD:
                yield pd.DataFrame(counts.items(), columns=names)
                counts.clear()
    yield pd.DataFrame(counts.items(), columns=names)


def count_words(documents: DataFrame, letters: int = LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in the column ``text``, for words of ``letters`` or more.

    Words are runs of Latin letters (with the accented ones up to U+00FF); only A to Z are
    lower-cased.  Null texts have none.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % letters)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted(batches, "text", lambda text: runs.findall(text.encode("utf-8", "surrogatepass").lower()
                                                                   .decode("utf-8", "surrogatepass")), ["word", "n"])

    return (documents.select("text").mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def all_grams(word: str) -> set[str]:
    """All different grams of a word that may be in the dictionary."""
    marked = f"^{word}$"
    return {marked[i:i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(marked) - size + 1)}


def frequent_grams(words: DataFrame, frequent: int = FREQUENT) -> dict[str, int]:
    """Grams that stand in more than ``frequent`` words, with the number of words.

    In a large vocabulary the limit is higher, so that there are at most :data:`DICTIONARY`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _counted(batches, "word", all_grams, ["gram", "n"])

    counts = checkpointed(words.select("word").mapInPandas(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    limit = max(frequent, (counts.agg(F.sum("n")).first()[0] or 0) // DICTIONARY)
    return dict(counts.where(F.col("n") > limit).toPandas().itertuples(index=False))


def decompose(word: str, dictionary: dict[str, int]) -> tuple[list[tuple[str, int]], int]:
    """A word's grams, numbered if they recur, and the most of them that one edit affects."""
    marked = f"^{word}$"
    size, spans = len(marked), set()
    for start in range(size - SHORTEST + 1):
        end = start + SHORTEST
        while marked[start:end] in dictionary and end < size:
            end += 1
        while marked[start:end] in dictionary and start:
            start -= 1
        spans.add((start, end))
    change = [0] * (size + 1)
    for start, end in spans:
        change[start] += 1
        change[end] -= 1
    covering, most = 0, 0
    for at in range(size - 1):
        covering += change[at]
        most = max(most, covering) if at else most
    seen: Counter = Counter()
    grams = []
    for start, end in sorted(spans):
        gram = marked[start:end]
        grams.append((gram, seen[gram]))
        seen[gram] += 1
    return grams, most


def keys_of(word: str, dictionary: dict[str, int]) -> Iterator[str]:
    """What a word meets its near words by: at least one key is the same."""
    grams, most = decompose(word, dictionary)
    needed = sorted(grams, key=lambda g: (dictionary.get(g[0], 0), -len(g[0]), g))[:most + 1]
    rare = [f"{gram}{number or ''}" for gram, number in needed if gram not in dictionary]
    yield from rare
    if len(rare) <= most:
        yield f"-{word}"
        yield from {f"-{word[:i]}{word[i + 1:]}" for i in range(len(word))}


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """All pairs of ``words`` (different values of ``word``, with ``n``) that are one edit apart.

    Returns ``word``, ``n``, ``near`` and ``near_n``, each pair in both directions.
    """
    dictionary = words.sparkSession.sparkContext.broadcast(frequent_grams(words, frequent))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                rows += [(key, len(word), word, n) for key in keys_of(word, dictionary.value)]
                if len(rows) > HELD:
                    yield pd.DataFrame(rows, columns=["key", "size", "word", "n"])
                    rows = []
            yield pd.DataFrame(rows, columns=["key", "size", "word", "n"])

    index = checkpointed(words.select("word", "n").mapInPandas(run, "key string, size int, word string, n long"))
    longer = index.select("key", F.explode(F.array("size", F.col("size") + 1)).alias("size"), F.col("size").alias("own"), "word", "n")
    pairs = (longer.alias("a").join(index.alias("b"), ["key", "size"]).where("a.own < size or a.word < b.word")
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
             .distinct())
    pairs = checkpointed(pairs)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain from each ``word`` over its ``form``.

    Chains have no cycles.  Each step doubles the distance that every word looks ahead.
    """
    state = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found = checkpointed(state.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                      F.col("further").isNotNull().alias("moved")))
        state = found.drop("moved")
        if found.where("moved").isEmpty():
            return state


def group_spellings(words: DataFrame, factor: int = FACTOR, frequent: int = FREQUENT) -> DataFrame:
    """The likely right form of every word.

    ``words`` has different words in ``word`` and their frequencies in ``n``; rows without a
    word are left out, other columns are ignored.  Returns ``word``, ``form`` (its most
    frequent near word, the first in code-point order of equals, if that is at least
    ``factor`` times as frequent as the word, else null), ``root`` (the last form that forms
    lead to, or the word), ``n``, ``n_near`` (its near words) and ``form_n``.
    """
    if factor < 2:
        raise ValueError("a form must be more frequent than its misspellings")
    words = checkpointed(words.where("word is not null").select("word", F.col("n").cast("long").alias("n")))
    best = near_words(words, frequent).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    frequent_enough = -F.col("best.n") >= factor * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent_enough, F.col("best.near")).alias("form"), F.when(frequent_enough, -F.col("best.n")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spellings(documents: DataFrame, letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """:func:`group_spellings` of all words in the texts of ``documents`` with so many letters and occurrences."""
    return group_spellings(count_words(documents, letters).where(F.col("n") >= occurrences))
