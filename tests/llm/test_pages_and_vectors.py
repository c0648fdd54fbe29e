"""Page and embedding operators against SQL, exact round trips and brute force on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from plantpulse.llm import embedding_dedup, page_text, queries, url_rules, warc

LONG = "<p>" + "same payload " * 20 + "</p>"
PAGES = [(1, "https://WWW.Example.net/en/1?x#y", LONG), (2, "http://example.com/de/", LONG), (3, "http://a.example.com/de", "short"),
         (4, "http://org/fr/x", "short"), (5, "http://b.org?fr/", None), (6, None, ""), (7, "no scheme/net/", "é" * 300),
         (8, "https://net", LONG), (9, "https://notnet.com/en/ a\nb", "x"), (10, "http://x.y.net/a", "\r\n\r\n" * 40), (11, "ftp://fakeexample.net/en/", "z"),
         (12, "http://example.net/en/", "\x00")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


def test_url_verdicts_equal_sql(spark, pages):
    import duckdb
    found = url_rules.match_rules(pages.drop("html"), url_rules.rule_table(spark, queries.URL_RULES))
    con = duckdb.connect()
    con.register("pages", pages.drop("html").toPandas())
    expected = {tuple(r) for r in con.execute(url_rules.URL_VERDICTS_SQL).fetchall() if r[0] != 6}
    got = {(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert {r for r in got if r[0] != 6} == expected
    assert (6, "", "", None, "allow") in got
    assert {r[3] for r in got} == {"net/", "example.net/en/", "example.com/de/", "org/fr/", None}


def test_archives_round_trip(pages, tmp_path):
    index = warc.write_bundles(warc.with_revisits(pages), str(tmp_path), frame_bytes=500)
    found = {r["page_id"]: r for r in warc.read_bundles(index, str(tmp_path), payloads=True).collect()}
    assert len(found) == len(PAGES)
    for page, url, html in PAGES:
        r, raw = found[page], (html or "").encode()
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(raw), hashlib.sha256(raw).hexdigest())
        first = min(p for p, _, h in PAGES if h == html) if len(raw) >= 100 else page
        assert (r["record_type"], r["refers_to"]) == (("revisit", first) if first != page else ("response", None))
        assert page != first or bytes(r["payload"]) == raw
    one = warc.read_bundles(index.where("page_id = 7"), str(tmp_path), payloads=True).collect()
    assert [bytes(r["payload"]).decode() for r in one] == ["é" * 300]


def test_main_text_leaves_out_page_furniture(spark):
    page = lambda body: f"<html><head><title>t</title></head><body><nav><a>Menu</a></nav>{body}<footer>End</footer></body></html>"
    rows = [("http://a.b/1", page("<article><h1>One &amp; two</h1><p>First  <b>bold</b>\n line<p>Second<div class='ad'>Buy</div><ul><li>x<li>y</ul>"
                                  "<script>var t='</p>'</script></article><section id='comments'><p>Me too</p></section>"), "One & two\nFirst bold line\nSecond\nx\ny"),
            ("http://a.b/2", page("<article><p>Only</p></article><aside>Side</aside>"), "Only"),
            ("http://c.d/1", page("<div class='sidebar'>No</div><div><p>Long enough text of one page</p><p>and more</p></div>"),
             "Long enough text of one page\nand more"),
            ("http://e.f/", "a &lt; b <unclosed", "a < b <unclosed"), (None, None, ""), (None, "", "")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string, expected string")
    found = {r["page_id"]: r for r in page_text.main_texts(pages).collect()}
    for i, (url, _, expected) in enumerate(rows):
        assert (found[i]["url"], found[i]["text"], found[i]["n_chars"]) == (url, expected, len(expected))


def test_main_text_is_whole_without_article_and_under_misleading_labels(spark):
    long = "Long text of the page. " * 20
    text = long.strip()
    rows = [("http://a.a/", f"<body><h1>Title</h1><p>Intro</p><div><p>{long}</p></div><section>End</section><nav>Menu</nav></body>", f"Title\nIntro\n{text}\nEnd"),
            ("http://b.b/", f"<body class='has-sidebar'><div class='sidebar'>No</div><h1>Title</h1><div>{long}</div></body>", f"Title\n{text}"),
            ("http://c.c/", f"<body><article class='post share'><p>{long}</p><article class='comment'>No</article></article></body>", text),
            ("http://d.d/", f"<body><div class='no-sidebar'><main id='widget'><p>{long}</p></main></div><div class='related'>No</div></body>", text),
            ("http://e.e/", f"<body><div class='with-sidebar'><h1>Title</h1><div>{long}</div><div class='sidebar'>No</div></div></body>", f"Title\n{text}")]
    found = page_text.main_texts(spark.createDataFrame([(i, *r[:2]) for i, r in enumerate(rows)], "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: r[2] for i, r in enumerate(rows)}


def test_wrapper_comes_from_all_pages_of_a_host(spark):
    tags = "address blockquote details dl fieldset figure ol pre section table ul h2 h3 h4".split()
    made = [("a.org", f"<body><main>short</main><{t}>x</{t}><article>{t} of a longer text</article></body>") for t in tags]
    found = page_text.infer_wrappers(spark.createDataFrame(made, "host string, html string").repartition(5)).collect()
    assert [(r["host"], r["branch"]) for r in found] == [("a.org", "/body/article")]
    assert all(f"<{t}>" in found[0]["wrapper"] for t in tags)


@pytest.mark.parametrize("block", [2000, 3])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 16))
    rows = [(i, (base[i % 12] + rng.standard_normal(16) * 0.12 * (i % 4)).tolist(), int(i % 12 % 3)) for i in range(120)]
    rows += [(200, rows[5][1], rows[5][2]), (5, rows[5][1], rows[5][2]), (201, None, 1), (202, [0.0] * 16, 1), (203, [float("nan")] * 16, 1),
             (204, [None] * 16, 1), (205, rows[0][1], None), (206, [], 0), (207, rows[0][1][:8], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    usable = [r[2] is not None and bool(r[1]) and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1]) for r in rows]
    unit = [np.float32(r[1]).astype(float) if ok else None for r, ok in zip(rows, usable)]
    links, group = Counter(), list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if usable[i] and usable[j] and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]):
                if unit[i] @ unit[j] / np.sqrt((unit[i] @ unit[i]) * (unit[j] @ unit[j])) >= 0.93:
                    links.update((i, j))
                    group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    expected = Counter((r[0], links[i], least[group[i]]) for i, r in enumerate(rows))
    found = Counter((r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_dedup.near_vectors(vectors).collect())
    assert sum(links.values()) > 100 and found == expected
    assert embedding_dedup.near_vectors(vectors.limit(0)).count() == 0
