"""Operators on crawled pages. The pages and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import time

from encore.llm import url_rules, warc
from encore.llm.html_text import main_text
from encore.llm.url_rules import Rule


def test_main_text_leaves_page_furniture_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href=/a>Home</a></li></ul></nav><div class="cookie-notice">We use cookies, please agree.</div>
    <main><article><h1>Head &amp;  line</h1><p>First&nbsp;part,<b> bold</b>
    text.<p>Second &lt;part&gt;.<ul><li>one<li>two</ul><form>Your mail <input></form>
    <script>var t="</p>";</script><div class="comments"><p>Nice article, I liked it a lot.</p></div></article></main>
    <aside>Related, more and more.</aside><div id="ad">Buy now, it is cheap.</div><footer>&copy; 2024</footer>"""
    assert main_text(page) == "Head & line\nFirst part, bold text.\nSecond <part>.\none\ntwo"


def test_main_text_without_landmarks_and_odd_pages():
    words = "A longer sentence, with commas and an end. " * 5
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div><h2>Title</h2><p>{words}</p></div>"
    assert main_text(page) == "Title\n" + words.strip()
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "<p", "plain")][:3] == ["", "", ""]


def test_wrappers_with_furniture_names_keep_the_article():
    words = ("A longer sentence, with commas and an end. " * 5).strip()
    comments = '<div class="comments"><article class="comment">Nice, I liked it.</article></div>'
    for start, end in (('<div class="content-sidebar-wrap"><main>', "</main></div>"), ("<form>", "</form>"),
                       ('<div class="content has-sidebar">', "</div>"), ('<article class="post comments-open">', "</article>")):
        assert main_text(f"<body>{start}<p>{words}</p>{end}{comments}</body>") == words


def test_pages_without_head_end_tables_and_names_inside_the_article():
    words = ("A longer sentence, with commas and an end. " * 5).strip()
    assert main_text(f"<html><head><title>T</title><body><p>{words}</body>") == words
    assert main_text(f"<title>T</title><meta charset=utf-8><p>{words}") == words
    assert main_text(f"<body><table><tr><td>{words}<td>Cell, too.</table><p>{words}") == f"{words}\nCell, too.\n{words}"
    assert main_text(f"<article><p>We saw <em class=related>odd</em> things.<p>{words}</article>") == "We saw odd things.\n" + words
    assert main_text(f"<article><h1 class=header>Title</h1><p class='share-price'>It fell.<p>{words}</article>") == f"Title\nIt fell.\n{words}"


def test_time_grows_in_proportion_to_unclosed_elements():
    start = time.process_time()
    assert main_text("".join(f"<div>Line {k}, and more." for k in range(20_000))).count("\n") == 19_999
    assert time.process_time() - start < 10


def test_archives_round_trip_over_any_ranges(spark):
    long = "<p>" + "é x " * 400
    pages = [(1, "http://a/1", long), (2, "http://a/2", long), (3, None, long), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", ""), *((k, "u", f"{k} " * k) for k in range(100, 160))]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"))
    for size in (200, 5000, 1 << 25):
        got = {r["page_id"]: r for r in warc.read_archives(spark, files, range_bytes=size).collect()}
        assert len(got) == len(pages)
        for page_id, url, html in pages:
            data, row = (html or "").encode(), got[page_id]
            revisit = page_id in (2, 3)
            assert (row["url"], row["payload_bytes"], row["payload_digest"]) == (url, len(data), hashlib.sha256(data).hexdigest())
            assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
            assert row["payload"] == (None if revisit else data)


def test_rules_and_aliases(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("block", "spam.org"), Rule("allow", "good.org")]
    pages = [
        (1, "http://WWW.Bad.com/x/1?q", ""), (2, "https://bad.com/y", ""), (3, "http://notbad.net", None), (4, None, None),
        (5, "no url", ""), (6, "http://mirror.net/a#top", '<link href="http://spam.org/a" rel="canonical">'),
        (7, "http://other.net/b", '<meta http-equiv="refresh" content="0; url=http://mirror.net/a">'),
        (8, "http://mixed.net/", "<link rel=canonical href=http://spam.org/z><link rel=canonical href=http://good.org/z>"),
    ]
    rows = {r["page_id"]: r for r in url_rules.judge_urls(
        spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"), rules).collect()}
    assert [rows[k]["verdict"] for k in range(1, 9)] == ["block", "allow", "allow", "allow", "allow", "block", "block", "allow"]
    assert [rows[k]["rule"] for k in (1, 2, 3, 6)] == ["bad.com/x/", "com/", None, None]
    assert (rows[1]["host"], rows[1]["path"], rows[4]["host"], rows[5]["path"]) == ("www.bad.com", "/x/1", "", "")


def test_relative_and_escaped_targets_are_aliases(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [(1, "http://foo.net/", refresh("es/index.html")), (2, "http://foo.net/a/b", refresh("../es/x")),
             (3, "http://foo.net/c", '<link rel="canonical" href="?a=1&amp;copy=2">'),
             (4, "http://foo.net/c?a=1&copy=2", refresh("/es/")), (5, "http://foo.net/d", refresh("http://[es/"))]
    rows = url_rules.judge_urls(spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"),
                                [Rule("block", "net", "/es/")]).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow"}


def test_only_real_attributes_of_shown_tags_name_aliases(spark):
    blocked = "http://foo.net/es/"
    pages = [("""<meta http-equiv=refresh content="0; url=/b#part?x">""", "allow"),  # names /b, which is blocked below only with ?x
             (f"""<link rel="canonical" title="it's" href="{blocked}">""", "block"),
             (f"""<link rel=canonical data-href="{blocked}" href="/free">""", "allow"),
             (f"""<!-- <link rel=canonical href="{blocked}"> -->""", "allow"),
             (f"""<link rel=canonical title='a > b' href='{blocked}'>""", "block"),
             ("<link " + "a='b' " * 20_000 + f"rel=canonical href={blocked}>", "block")]
    rows = [(k, f"http://foo.net/{k}", html) for k, (html, _) in enumerate(pages)]
    rows.append((99, "http://foo.net/b?x", f"<link rel=canonical href={blocked}>"))
    found = url_rules.judge_urls(spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING"), [Rule("block", "net", "/es/")])
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {**{k: v for k, (_, v) in enumerate(pages)}, 99: "block"}
