import numpy as np
import pytest
import xxhash

from thermocline.llm.urls import RULES, DigestArray, judge_urls, listed_rules


def test_rules_subdomains_and_words(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "no scheme.org/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?y=/": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://example.org/en/12#a?": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org": ("example.org", "", None, "allow"),
        "x://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "x://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "x://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "x://m.adult-x.example.net/fr/": ("m.adult-x.example.net", "/fr/", None, "block"),
        "x://É.net?q": ("É.net", "", None, "allow"),
    }
    rows = [(i, u, "z") for i, u in enumerate([*cases, "x://a.com/de/"])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: cases[u] for i, u, _ in rows}
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_equal_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda s: len(s))
    DigestArray.write(str(tmp_path / "rules"), {"ab": 0, "cd": 1, "xyz": 1})
    array = DigestArray(str(tmp_path / "rules"))
    assert np.array_equal(array.find([b"cd", b"ab", b"ef", b"xyz", b"w"]), [1, 0, -1, 1, -1])
    assert len(RULES) == 5


def test_rules_from_a_table(spark):
    """100,000 hosts, and a host of 50,000 labels."""
    hosts = spark.range(100_000).selectExpr("'block' AS verdict", "concat('h', id, '.example') AS rule")
    more = spark.createDataFrame([("allow", "h7.example"), ("allow", "h8.example/ok/"), (None, "x"), ("block", None)], "verdict string, rule string")
    rules = listed_rules(hosts.unionByName(more))
    assert len(rules) == 100_001
    urls = ["x://a.h5.example", "x://h7.example/ok/", "x://h8.example/ok/1", "x://h100000.example/", "x://" + "a." * 50_000 + "h9.example/z"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        0: ("h5.example", "block"), 1: ("h7.example", "block"), 2: ("h8.example/ok/", "allow"), 3: (None, "allow"), 4: ("h9.example", "block")}
    with pytest.raises(ValueError, match="more than 9 rules"):
        listed_rules(hosts, most=9)
