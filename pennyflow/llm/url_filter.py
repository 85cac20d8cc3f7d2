"""URL filtering by rules and by host reputation.

What a page holds decides whether it counts as a bad outcome of its host: too few words, or
too many with runs of symbols.  Where there is only the url, pages that a rule blocks count as bad
and all others as good, also those without a rule: most rules can only block, so they alone would
make every host look bad.  A host's share of bad pages is shrunk towards that of its registered domain, the domain's towards its suffix's, and
the suffix's towards the overall share.  How strongly is estimated from how much the
shares differ at each level (a beta-binomial prior).  A host without a rule is blocked
when even the low end of its estimated share is above the limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennyflow.llm.common import checkpointed

#: Pages that the overall share counts for in a suffix, of which nothing else may be known.
OVERALL = 2.0
#: A page with fewer words is bad, and so is one with a larger share of words that hold three symbols in a row.
LEAST_WORDS, MOST_SYMBOLS = 20, 0.1
#: Second-level names under which country domains are registered, as in "co.uk".
SHARED_SUFFIX = r"(?:ac|co|com|edu|gov|ltd|me|ne|net|nhs|nom|or|org|plc|sch)\.[a-z]{2}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Decides urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of ``url``; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, url.substr(at + 3, F.length(url))), F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule], give) -> Column:
    """``give(rule)`` of the longest rule that fits, or null."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.lit(give(r)))
            for r in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def bad_page(html: Column) -> Column:
    """1 if a page holds next to no text or mostly symbols, 0 if not, null for a null page.

    Markup, scripts and styles don't count.  Each pattern takes time in proportion to the
    page, also if its tags are never closed.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)", " ")
    text = F.regexp_replace(text, r"<[^>]*+(?:>|\z)", " ")
    text = F.regexp_replace(F.regexp_replace(text, r"&(?:nbsp|#160);", " "), r"&#?[A-Za-z0-9]{1,31};", "&")
    words = F.regexp_count(text, F.lit(r"\S++"))
    symbols = F.regexp_count(text, F.lit(r"[^\s\p{L}\p{M}\p{N}]{3,}+\S*+"))
    return ((words < LEAST_WORDS) | (symbols > words * MOST_SYMBOLS)).cast("int")


def registered(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of ``host``; a single name is both."""
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]*\.(?:{SHARED_SUFFIX}|[^.]*))$", 1)
    return (F.when(domain == "", host).otherwise(domain),
            F.regexp_extract(host, rf"(?:^|\.)({SHARED_SUFFIX}|[^.]*)$", 1))


def _strength(children: DataFrame) -> float:
    """Prior strength in pages, by moments, from columns ``pages``, ``bad`` and ``prior``."""
    spread = F.col("prior") * (1 - F.col("prior"))
    off = F.col("bad") / F.col("pages") - F.col("prior")
    seen = children.where("pages > 0").agg(F.sum(F.col("pages") * off * off - spread),
                                           F.sum(spread * (F.col("pages") - 1))).first()
    alike = min(max((seen[0] or 0.0) / seen[1], 0.001), 0.999) if seen[1] else 0.5
    return 1 / alike - 1


def _shrunk(children: DataFrame, strength: float) -> DataFrame:
    """Adds ``rate``, the posterior mean, and ``weight``, the pages that it rests on.

    A prior counts for no more pages than it rests on itself (``prior_weight``).
    """
    counts = F.least(F.lit(strength), "prior_weight")
    return (children.withColumn("weight", F.col("pages") + counts)
            .withColumn("rate", (F.col("bad") + F.col("prior") * counts) / F.col("weight")))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Estimated share of bad pages of each host.

    ``outcomes``: ``host`` and ``bad`` (1, 0, or null where nothing is known), one row a
    page.  Returns ``host``, ``pages`` (labelled ones), ``rate`` and ``low``, which lies
    ``deviations`` standard deviations below the rate.  A host of which little is known, at
    any level, has a low ``low``.  Without any labelled page every rate is 0.5.
    """
    domain, suffix = registered(F.col("host"))
    hosts = (outcomes.groupBy("host").agg(F.count("bad").alias("pages"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
             .withColumn("domain", domain).withColumn("suffix", suffix))
    hosts = checkpointed(hosts)
    sums = F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    domains = checkpointed(hosts.groupBy("domain", "suffix").agg(*sums))
    suffixes = checkpointed(domains.groupBy("suffix").agg(*sums))
    pages, bad = suffixes.agg(F.sum("pages"), F.sum("bad")).first()
    prior = F.col("rate").alias("prior"), F.col("weight").alias("prior_weight")
    suffixes = _shrunk(suffixes.withColumn("prior", F.lit(float(bad) / pages if pages else 0.5))
                       .withColumn("prior_weight", F.lit(OVERALL)), OVERALL)
    domains = domains.join(suffixes.select("suffix", *prior), "suffix")
    domains = _shrunk(domains, _strength(domains))
    hosts = hosts.join(domains.select("domain", *prior), "domain")
    hosts = _shrunk(hosts, _strength(hosts))
    # Wilson's bound: it stays wide for a host of which little is known, even if all of that is bad.
    rate, own = F.col("rate"), F.lit(deviations ** 2) / F.col("weight")
    low = (rate + own / 2 - F.sqrt(own * rate * (1 - rate) + own * own / 4)) / (1 + own)
    return hosts.select("host", "pages", "rate", low.alias("low"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, limit: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``pages``: ``page_id``, ``url`` and, if there is one, ``html``, which gives the hosts'
    outcomes (a null page none); other columns are ignored.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null where none fits), ``verdict``, and the host's
    ``bad_rate`` and ``bad_rate_low``.  A rule's verdict stands; other pages are blocked
    if ``bad_rate_low`` is above ``limit``.  Null urls have an empty host and path.
    Every input row gives one row.
    """
    host, path = host_and_path(F.col("url"))
    content = bad_page(F.col("html")) if "html" in pages.columns else F.lit(None).cast("int")
    split = pages.select("page_id", host.alias("host"), path.alias("path"), content.alias("content"))
    judged = split.select("*", deciding_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path).alias("rule"),
                          deciding_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict).alias("ruled"))
    bad = (F.col("content") if "html" in pages.columns
           else F.coalesce(F.col("ruled") == "block", F.lit(False)).cast("int"))
    known = checkpointed(host_reputation(judged.select("host", bad.alias("bad"))))
    own = F.when(F.col("low") > limit, "block").otherwise("allow")
    return (judged.join(known, "host")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"),
                    F.col("rate").alias("bad_rate"), F.col("low").alias("bad_rate_low")))
