"""URL rules against a plain matcher."""

import random
import re

from journalstate.llm.url_rules import UrlRule, judge_urls, site_rule

PARTS = {"**": r"(?s:.*)", "*": r"[^/]*", "?": r"[^/]"}


def plain_verdict(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule in rules:
        tokens = re.findall(r"\\.|\*+|.", rule.glob, re.S)
        literal = [t[-1] for t in tokens if t[0] not in "*?"]
        pattern = "".join(PARTS.get(t[:2], None) or re.escape(t[-1]) for t in tokens)
        size = len("".join(literal).encode())
        if re.fullmatch(pattern, "." + host + path) and (best is None or size > best[0]):
            best = (size, rule)
    return (host, path, best and best[1].name, best[1].verdict if best else otherwise)


def check(spark, urls, rules):
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "id int, url string, rule string")
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(table, rules).collect()}
    assert got == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    return got


def test_sites_paths_and_odd_urls(spark):
    rules = [site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("com/de/", "block"), site_rule("a*b.net/", "block")]
    urls = [
        None, "", "example.org/es/", "http://", "http://example.org", "http://example.org/", "HTTP://M.Example.ORG/es/1?x#y",
        "http://example.org/ES/", "http://badexample.org/es/", "http://x.com/de", "http://x.com/de/", "http://x.net/a.com/de/",
        "http://x.net?u=http://y.org/", "http://com/de/", "http://a*b.net/", "http://aXb.net/", "http://münchen.org/ü", "ftp://é.com/de/é",
        "http://x.com/" + "long/" * 5000, "http://x.com/de/" + "é" * 5000, "http://example.org/es/",
    ]
    got = check(spark, urls, rules)
    assert [got[i][2:] for i in (6, 8, 10, 11)] == [("example.org/es/", "block"), ("org/", "allow"), ("com/de/", "block"), (None, "allow")]


def test_many_globs_match_a_plain_matcher(spark):
    rng = random.Random(6)
    piece = lambda letters, n: "".join(rng.choice(letters) for _ in range(rng.randint(1, n)))
    rules = [UrlRule(piece(["a", "b", "é", ".", "/", "*", "**", "?", "\\*", "ab", ".a"], 7), "block", str(i)) for i in range(300)]
    urls = [f"http://{piece('abé.', 6)}/{piece('abé./*', 6)}" for _ in range(400)]
    check(spark, urls, rules + [UrlRule("**.a/b", "allow", "last")])


def test_no_rules_and_empty_tables(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), []).count() == 0
    assert check(spark, ["http://x.org/", None], []) == {0: ("x.org", "/", None, "allow"), 1: ("", "", None, "allow")}
