"""Url rules and host reputation on small tables."""

from pyspark.sql import functions as F

from pennyflow.llm.url_filter import bad_page, host_reputation, judge_urls, registered

URLS = {
    1: ("https://Sub.COM/x", "sub.com", "/x", "com/", "allow"),
    2: ("http://m.example.com/en/7?a=/es/", "m.example.com", "/en/7", "example.com/en/", "block"),
    3: ("http://www.example.com/en/7#top", "www.example.com", "/en/7", "www.example.com/en/", "allow"),
    4: ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    5: ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    6: ("no scheme/en/", "", "", None, "allow"),
    7: (None, "", "", None, "allow"),
    8: ("x://y://z/fr/", "y:", "//z/fr/", None, "allow"),
    9: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
}


def test_rules(spark):
    pages = spark.createDataFrame([(i, u[0], "clash") for i, u in URLS.items()] * 2, "page_id long, url string, host string")
    found = [(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages).collect()]
    assert sorted(found, key=str) == sorted([(i, *u[1:]) for i, u in URLS.items()] * 2, key=str)


def test_other_pages_follow_their_host(spark):
    pages = [(i, f"http://bad.net/es/{i}") for i in range(300)] + [(900, "http://bad.net/de/"), (902, "http://other.org/")]
    verdict = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert verdict[900] == "block" and verdict[902] == "allow"


def test_some_blocked_pages_do_not_block_their_host(spark):
    pages = [(i, f"http://news{i % 3}.net/{'fr' if i % 5 == 0 else 'en'}/{i}") for i in range(300)]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == set(range(0, 300, 5))


def test_rates_are_shrunk_and_bounded(spark):
    rows = [("a.x.com", 1)] * 50 + [("b.x.com", 1)] + [("c.y.com", 0)] * 50 + [("d.y.com", 1)] + [("e.z.com", None)]
    found = {r["host"]: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["a.x.com"]["rate"] > found["b.x.com"]["rate"] > found["d.y.com"]["rate"] > found["c.y.com"]["rate"]
    assert all(r["low"] <= r["rate"] for r in found.values())
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_registered_domains(spark):
    want = {"a.b.co.uk": ("b.co.uk", "co.uk"), "b.com.au": ("b.com.au", "com.au"), "x.y.example.com": ("example.com", "com"),
            "example.com": ("example.com", "com"), "co.uk": ("co.uk", "co.uk"), "localhost": ("localhost", "localhost"),
            "": ("", ""), "de": ("de", "de"), "a.uk": ("a.uk", "uk")}
    domain, suffix = registered(F.col("host"))
    found = spark.createDataFrame([(h,) for h in want], "host string").select("host", domain, suffix).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == want


# Page texts made up for the tests.
PROSE = "<p>" + "Plain words of a page, with a comma. " * 5 + "</p>"
JUNK = "<p>" + "word%%% other### &amp;&amp;&amp; plain " * 10 + "</p>"


def test_what_a_page_holds(spark):
    pages = {PROSE: 0, JUNK: 1, "": 1, None: None, "<script>" + PROSE: 1, f"<style>###</style>{PROSE}": 0,
             PROSE + "&nbsp;&nbsp;&nbsp; " * 30: 0, "<" * 500_000: 1, "<script" * 200_000: 1, "%" * 1_000_000: 1}
    found = spark.createDataFrame([(h,) for h in pages], "html string").select("html", bad_page(F.col("html"))).collect()
    assert {r[0]: r[1] for r in found} == pages


def shrunk_low(counts):
    """Low end of each host's share, from {host: (pages, bad)}, in plain Python; no host has a shared suffix."""
    def grouped(level, cut):
        sums = {}
        for name, (pages, bad) in level.items():
            had = sums.get(cut(name), (0, 0))
            sums[cut(name)] = (had[0] + pages, had[1] + bad)
        return sums

    def shrink(level, priors, strength):
        return {name: ((bad + priors[name][0] * min(strength, priors[name][1])) / (pages + min(strength, priors[name][1])),
                       pages + min(strength, priors[name][1])) for name, (pages, bad) in level.items()}

    def strength(level, priors):
        off = scale = 0
        for name, (pages, bad) in level.items():
            prior = priors[name][0]
            off += pages * (bad / pages - prior) ** 2 - prior * (1 - prior)
            scale += prior * (1 - prior) * (pages - 1)
        return 1 / min(max(off / scale, 0.001), 0.999) - 1

    domains = grouped(counts, lambda h: ".".join(h.split(".")[-2:]))
    suffixes = grouped(domains, lambda d: d.split(".")[-1])
    overall = sum(b for _, b in suffixes.values()) / sum(p for p, _ in suffixes.values())
    rates = shrink(suffixes, {s: (overall, 2.0) for s in suffixes}, 2.0)
    priors = {d: rates[d.split(".")[-1]] for d in domains}
    rates = shrink(domains, priors, strength(domains, priors))
    priors = {h: rates[".".join(h.split(".")[-2:])] for h in counts}
    rates = shrink(counts, priors, strength(counts, priors))
    low = {}
    for host, (rate, weight) in rates.items():
        own = 1.645 ** 2 / weight
        low[host] = (rate + own / 2 - (own * rate * (1 - rate) + own * own / 4) ** 0.5) / (1 + own)
    return low


def test_hosts_are_judged_by_what_their_pages_hold(spark):
    shares = {"junk.farm.org": (60, 57), "more.farm.org": (5, 5), "new.farm.org": (1, 0), "good.press.org": (80, 2),
              "mixed.press.org": (40, 20), "one.lone.info": (1, 1), "many.lone.info": (30, 30)}
    pages = [(f"http://{host}/{i}", JUNK if i < bad else PROSE) for host, (n, bad) in shares.items() for i in range(n)]
    found = judge_urls(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string"))
    low = shrunk_low(shares)
    rows = found.collect()
    assert len(rows) == len(pages)
    for r in rows:
        assert abs(r["bad_rate_low"] - low[r["host"]]) < 1e-9
        assert r["verdict"] == ("block" if low[r["host"]] > 0.5 else "allow") and r["rule"] is None
    blocked = {r["host"] for r in rows if r["verdict"] == "block"}
    assert {"junk.farm.org", "many.lone.info"} <= blocked and not blocked & {"good.press.org", "mixed.press.org"}
