from __future__ import annotations

import time

from clinical_lake.llm import html_extraction, url_filter
from clinical_lake.llm.labelled_pages import labelled_pages

PAGES = {
    1: "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>First  line\n here.<p>se<b>co</b>nd<script>var x='</p>'</script></article><footer>&copy; us</footer>",
    2: "<div class='ad'>Buy this long and lovely thing today, friends.</div><article><p>Real text.</p><form>Your name</form></article>",
    3: None,
    4: "",
    5: "<article><p>" + "long " * 30_000 + "</p></article>",
    6: "<nav><a href='/'>Home</a></nav>",
    7: "<html><head><meta charset='utf-8'><title>Name</title><style>p {}</style><body><article><p>Real text.</p></article></body></html>",
    8: "<head><title>Name</title><article><p>Real text.</p></article>",
    9: "<head><title>Name</title>\n<noscript><link href='x'><body><article><p>Real text.</p></article>",
    10: "<article><p>Real <![foo[bar]]>text.</p><?php x ?></article>",
    11: "<article><p>Real text.</p></article><!-- left open <p>Hidden text.</p>",
    12: "<article><p>Real <!-->text<!-- a --!>.</p></article><a href='left open",
}
TEXTS = {1: "A & B First line here. second", 2: "Real text.", 3: "", 4: "", 5: ("long " * 30_000).strip(), 6: "", 7: "Real text.", **{i: "Real text." for i in range(8, 13)}}


def test_main_text(spark):
    rows = [(i, f"http://x/{i}", html, "text") for i, html in PAGES.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()} == TEXTS
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def test_unclosed_tags_cost_in_proportion():
    model = html_extraction.default_model()

    def seconds(page: str) -> float:
        start = time.process_time()
        html_extraction.main_text(page, model)
        return time.process_time() - start

    # Made-up pages: twenty times the tags would take 400 times as long if each looked at all that are open.
    for part in ("<div>x", "<b>x", "<div class='c{}'>x", "<i></p>x", "<!-- x", "<a "):
        made = [part.format(chr(97 + i % 26) * (1 + i // 26 % 40)) for i in range(20_000)]
        assert seconds("".join(made)) < 100 * max(0.01, seconds("".join(made[:1000])))


def test_labels_of_pages_with_unseen_text():
    model = html_extraction.default_model()
    pages = [html_extraction.blocks_of(page) for page in labelled_pages(copies=3, seed=77)]
    right = [label == block.is_main for page in pages for label, block in zip(model.label(page), page)]
    assert sum(right) / len(right) > 0.97


def test_url_rules_and_parts(spark):
    urls = {
        "http://News.ORG/a?b": ("news.org", "/a", "org/", "allow"),
        "https://m.example.org/es/1#x": ("m.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
        "x://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://notorg/fr/": ("notorg", "/fr/", None, None),
        "http://a.org": ("a.org", "", None, None),
        "a.org/x": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_model_learns_from_ruled_urls(spark):
    """Made-up hosts: paths below /casino/ are blocked where a rule knows them, and look alike elsewhere."""
    rules = (url_filter.UrlRule("known.test", "/", "allow"), url_filter.UrlRule("known.test", "/casino/", "block"))
    rows = [(i, f"http://{h}.test/{'casino' if i % 2 else 'garden'}/{i}") for i, h in enumerate(["known"] * 400 + ["other"] * 100)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    right = [r.verdict == ("block" if r.page_id % 2 else "allow") for r in judged]
    assert len(right) == 100 and sum(right) >= 95
