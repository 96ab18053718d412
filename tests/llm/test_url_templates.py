"""Hosts, rules and learned path templates."""

from __future__ import annotations

from carestar.llm.url_templates import Rule, judge_urls

RULES = (Rule("block", "bad.test", "/"), Rule("allow", "www.bad.test", "/ok/"), Rule("block", "shop.test", "/ads/1"))


def judged(spark, urls, rules=RULES):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.url: r for r in judge_urls(rows, rules).collect()}


def test_hosts_paths_and_rules(spark):
    urls = {
        "http://WWW.Bad.test/ok/1?x#y": ("www.bad.test", "/ok/1", "www.bad.test/ok/", "allow"),
        "http://www.bad.test/OK/": ("www.bad.test", "/OK/", "bad.test/", "block"),
        "http://bad.test": ("bad.test", "", None, "allow"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "a?u=http://bad.test/a://b": ("bad.test", "/a://b", "bad.test/", "block"),
        "http://É.test\n/p\n#f": ("É.test\n", "/p\n", None, "allow"),
        "://": ("", "", None, "allow"),
        "bad.test/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    found = judged(spark, urls)
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in found.items()} == urls


def test_templates_learn_from_labelled_urls(spark):
    ads = [f"http://shop.test/ads/{i}" for i in range(100, 200)]
    others = [f"http://shop.test/ads/{i}" for i in range(20, 30)]
    items = [f"http://shop.test/item/{i}" for i in range(50)]
    slugs = [f"http://wiki.test/{'abcdefgh'[i % 8]}x{'klmnopqrst'[i // 8]}/edit" for i in range(80)]
    found = judged(spark, ads + others + items + slugs)
    assert {found[u].verdict for u in ads} == {"block"} and {found[u].rule for u in ads} == {"shop.test/ads/1"}
    # No rule fits these, but nearly all labelled urls of their template are blocked.
    assert {(found[u].verdict, found[u].rule, found[u].template) for u in others} == {("block", None, "/ads/*")}
    assert {found[u].verdict for u in items} == {"allow"}
    assert {found[u].template for u in slugs} == {"/*/edit"}


def test_blocked_sections_do_not_judge_others_on_large_sites(spark):
    rules = (Rule("block", "site.test", "/de/"), Rule("block", "site.test", "/ads/"))
    for sections in (10, 80):
        blocked = [f"http://site.test/{s}/{i}" for s in ("de", "ads") for i in range(30)]
        names = [f"{'abcdefgh'[i % 8]}x{'klmnopqrst'[i // 8]}" for i in range(sections)]
        # The last one is a number and reads like a merged section.
        clean = [f"http://site.test/{s}/1" for s in [*names, "7"]]
        found = judged(spark, blocked + clean, rules)
        assert {found[u].verdict for u in blocked} == {"block"}
        assert {(found[u].verdict, found[u].purity) for u in clean} == {("allow", 0.5)}


def test_templates_learn_from_labels_of_pages(spark):
    spam = [(f"http://blog.test/spam/{i}", "block" if i < 40 else None) for i in range(50)]
    posts = [(f"http://blog.test/post/{i}", "allow" if i < 40 else None) for i in range(50)]
    pages = spark.createDataFrame(spam + posts, "url string, label string")
    found = judge_urls(pages, RULES, label_column="label").collect()
    assert {(r.template, r.verdict, r.rule) for r in found} == {("/spam/*", "block", None), ("/post/*", "allow", None)}
    assert {r.verdict for r in judge_urls(pages, RULES).collect()} == {"allow"}


def test_empty_table_and_no_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, ["http://a.test/"], ())["http://a.test/"].verdict == "allow"
