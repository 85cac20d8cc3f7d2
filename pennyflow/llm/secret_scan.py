"""Scanning texts for secrets, with a ledger of what has been scanned.

A text is addressed by its SHA-256, so every distinct version is scanned once however
many documents hold it.  The ledger records which versions of which rules have seen a
text; a later run scans only new texts, and old texts only with new rules.  Findings are
joined back to every document that holds the text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed
from pennyflow.sinks.ledger import read_parquet_or_empty


class Rule(NamedTuple):
    """Finds matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


BASE_RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
#: Credentials that name themselves: private key blocks, signed web tokens, repository and chat tokens.
MORE_RULES = (
    # A key goes up to its end line, whatever headers and line ends it has.  One that is cut off has lines of 40 or more.
    Rule("private_key", 2, r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"
                           r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{40,}+)*+)", 0, 27),
    Rule("web_token", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 0, 30),
    Rule("service_token", 1, r"(?:gh[pousr]_|xox[abprs]-)[A-Za-z0-9-]+", 0, 20),
)
RULES = BASE_RULES + MORE_RULES

LEDGER = "blob string, rules array<string>, spans array<struct<start:int,rank:int,rule:string,end:int>>"


def name(rule: Rule) -> str:
    """The rule's kind and version, as the ledger keeps them."""
    return f"{rule.kind}@{rule.version}"


def address(text: Column) -> Column:
    """Content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: Rule, rank: int) -> Column:
    """The text between the rule's matches, the matches and the measured groups, or null if there are none."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.struct(F.lit(rank).alias("rank"), F.lit(name(rule)).alias("rule"), F.lit(rule.least).alias("least"),
                     F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                                  F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("hit"),
                                  F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
                                  .alias("part")).alias("parts"))
    return F.when(F.array_contains("todo", name(rule)) & text.rlike(rule.pattern), found)


def scan(texts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for distinct ``blob``, ``text`` and ``todo`` (names of the rules to run).

    Matches of a rule are the leftmost ones that don't overlap; those with too short a
    group are dropped afterwards.  A match starts where the gaps and matches before it
    end, counted in code points.
    """
    found = (texts.select("blob", F.explode(F.array_compact(F.array(*[_matches(r, i) for i, r in enumerate(rules)])))
                          .alias("found"))
             .select("blob", "found.rank", "found.rule", "found.least", F.posexplode("found.parts").alias("place", "at"))
             .where("at.hit is not null"))
    so_far = (Window.partitionBy("blob", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    end = F.sum(F.col("at.gap") + F.col("at.hit")).over(so_far).cast("int")
    return (found.withColumn("end", end).where("at.part >= least")
            .groupBy("blob").agg(F.array_sort(F.collect_list(
                F.struct((F.col("end") - F.col("at.hit")).alias("start"), "rank", "rule", "end"))).alias("spans")))


def unscanned(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Each distinct text that some of ``rules`` have not seen: ``blob``, ``text`` and ``todo``, those rules' names."""
    names = F.array(*[F.lit(name(r)) for r in rules])
    texts = documents.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is None:
        return texts.dropDuplicates(["blob"]).withColumn("todo", names)
    seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    return (texts.dropDuplicates(["blob"]).join(seen, "blob", "left")
            .withColumn("todo", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0).drop("seen"))


def update_ledger(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for the texts of ``documents`` that rules of ``rules`` have not seen yet.

    Append them to ``ledger`` (schema :data:`LEDGER`; none: nothing was scanned before).
    Texts without a secret get a row too, so that they aren't scanned again.
    """
    texts = unscanned(documents, ledger, rules)
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:int,rule:string,end:int>>"))
    return (texts.select("blob", "todo").join(scan(texts, rules), "blob", "left")
            .select("blob", F.col("todo").alias("rules"), spans.alias("spans")))


def findings(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``blob`` and ``spans`` of every text in which the current ``rules`` found something."""
    spans = ledger.select("blob", F.explode("spans").alias("span")).where(F.col("span.rule").isin([name(r) for r in rules]))
    return spans.groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))


def find_secrets(documents: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES,
                 keep: Sequence[str] | None = None) -> DataFrame:
    """Every input row as ``row`` (columns ``keep``; all by default), with ``spans`` of the secrets in its text.

    Spans are ordered by start, then by the order of ``rules``; each has ``start``,
    ``end`` (exclusive, in code points), ``rule`` and its ``rank``.  Texts without secrets, empty and
    null ones have an empty list.  Repeated rows each keep their own result.
    """
    found = scan(unscanned(documents, ledger, rules), rules)
    return _with_findings(documents, found if ledger is None else found.unionByName(ledger.select("blob", "spans")), rules, keep)


def find_with_ledger(documents: DataFrame, path: str, rules: Sequence[Rule] = RULES,
                     keep: Sequence[str] | None = None) -> DataFrame:
    """:func:`find_secrets` by the ledger stored at ``path``, which is brought up to date first.

    Only texts and rule versions that the ledger lacks are scanned; what they give is added
    to it.  A folder that doesn't exist yet is a ledger without rows.  Don't let two runs
    add to one ledger at a time: both would scan the same texts, and findings stay right.
    """
    spark = documents.sparkSession
    ledger = read_parquet_or_empty(spark, path, LEDGER)
    update_ledger(documents, ledger if ledger.inputFiles() else None, rules).write.mode("append").parquet(path)
    return _with_findings(documents, spark.read.schema(LEDGER).parquet(path), rules, keep)


def _with_findings(documents: DataFrame, ledger: DataFrame, rules: Sequence[Rule], keep: Sequence[str] | None) -> DataFrame:
    hits = checkpointed(findings(ledger, rules))
    rows = documents.select(F.struct(*(keep or documents.columns)).alias("row"), address(F.col("text")).alias("blob"))
    return (rows.join(hits, "blob", "left")
            .select("row", F.coalesce("spans", F.array().cast(hits.schema["spans"].dataType)).alias("spans")))


def count_of(rule: Rule, spans: Column) -> Column:
    """How many of ``spans`` the rule found."""
    return F.size(F.filter(spans, lambda s: s["rule"] == name(rule))).cast("long")


def described(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.substring_index(s["rule"], "@", 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        before = F.when(span["start"] >= state["at"], F.concat(
            text.substr(state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.concat(state["done"], before).alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["done"], text.substr(s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
