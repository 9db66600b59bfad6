import re

from storeroom.llm.url_rules import BLOCKED_GLOBS, SITE_RULES, WildcardAutomaton, judge_urls


def test_automaton_equals_regular_expressions():
    globs = ["a*", "*a", "a*b*c", "*", "abc", "", "*ab*ab*", "x" * 70 + "*y"]
    texts = ["", "a", "abc", "aab", "xxabyyabzz", "abab", "aba", "x" * 70 + "y", "x" * 70 + "zzy", "x" * 69 + "y", "b" * 5000]
    found = WildcardAutomaton([g.encode() for g in globs]).matches([t.encode() for t in texts])
    for text, row in zip(texts, found.tolist()):
        assert row == [re.fullmatch(g.replace("*", ".*"), text) is not None for g in globs]


def expected(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    return host, path, None, None


def test_longest_rule_wins(spark):
    urls = [None, "", "no scheme.com/", "http://example.com/en/a?x=/fr/", "https://WWW.Example.com/en/", "https://m.www.example.com/en/x#y",
            "http://badexample.com/en/", "http://example.com", "http://example.com?q", "http://a.net/es/", "http://net/fr/", "http://xnet/fr/",
            "http://a.org/x.com/", "http://a.org/login", "http://spam-farm.example.org/en/1", "http://É.com/é", "a://b://c.com/", "http://a.com/" + "x" * 100_000]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, url in enumerate(urls):
        host, path, rule, verdict = expected(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, rule)
        assert rows[i].verdict == (verdict or ("block" if i in (13, 14) else "allow")), url
    assert "*/login*" in BLOCKED_GLOBS
    assert judge_urls(pages.limit(0)).count() == 0
