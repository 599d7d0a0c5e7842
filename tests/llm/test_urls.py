from shopwright.llm import urls


def judge(spark, given):
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string").selectExpr("*", "'x' as host")
    return {r.page_id: r for r in urls.judge_urls(pages).collect()}


def test_parts_and_rules(spark):
    given = {
        "http://A.Example.ORG/es/1?q": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#x": ("example.org", "/en/17", "example.org/en/1", "block"),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org": ("example.org", "", None, None),
        "http://x.com/fr/a://b": ("x.com", "/fr/a://b", "com/fr/", "allow"),
        "http://x.com/de/?a": ("x.com", "/de/", "com/de/", "block"),
        "http://É.com?/de/": ("É.com", "", None, None),
        "no scheme.com/de/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = judge(spark, given)
    assert len(rows) == len(given)
    for row, (host, path, rule, verdict) in zip((rows[i] for i in range(len(given))), given.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")


def test_reputation_is_shrunk_towards_the_domain(spark):
    outcomes = [("a.bad.com", 1)] * 60 + [("b.bad.com", 1)] * 40 + [("good.com", 0)] * 90 + [("x.good.com", 0)] * 50
    outcomes += [("new.bad.com", None), ("new.good.com", None), ("one.good.com", 1), ("other.net", None)]
    frame = spark.createDataFrame(outcomes, "host string, blocked int")
    found = {r.host: r for r in urls.host_reputation(frame).collect()}
    assert len(found) == 8
    assert found["a.bad.com"].bad_bound > 0.5
    assert found["new.bad.com"].bad_share > 0.5 > found["other.net"].bad_share > found["new.good.com"].bad_share
    assert found["one.good.com"].bad_bound < 0.5
    assert all(r.bad_bound <= r.bad_share for r in found.values())


def test_no_labelled_page_and_no_page(spark):
    rows = judge(spark, ["http://a.net/", "http://a.net/", "http://b.net/x"])
    assert [rows[i].verdict for i in range(3)] == ["allow"] * 3
    assert judge(spark, []) == {}
