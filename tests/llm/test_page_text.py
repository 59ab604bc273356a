import numpy as np

from arenalake.llm import page_text

ARTICLE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
<div class="cookie-notice"><div>We use</div> cookies</div><header>Site</header><article><header><h1>A &amp; B</h1></header><p><b>One
 two<br><p>three<aside>ad</aside> four</p><form><p>mail</p></form><div class='comments'><p>nice</p></div><p>a &lt; b</article>
<footer>&copy; x</footer>"""


def test_article_without_its_surroundings(spark):
    rows = [(1, "http://h/1", ARTICLE, "x"), (1, "http://h/1", ARTICLE, "x"), (2, None, None, None), (None, "u", "", "x"),
            (3, "http://h/3", "<article></article>", "x"), (4, "http://h/4", "<article><p>" + "w " * 100_000, "x")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert got.columns == ["page_id", "url", "text"]
    texts = sorted((str(r.page_id), r.text) for r in got.collect())
    whole = "A & B\n\nOne two\n\nthree\n\nfour\n\na < b"
    assert texts == sorted([("1", whole), ("1", whole), ("2", ""), ("None", ""), ("3", ""), ("4", ("w " * 100_000).strip())])
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_only_side_matter_is_dropped_from_an_article():
    # Made-up pages, with end tags left out where HTML allows it.
    cases = {
        "<div class='page has-sidebar'><article><h2 id=related-work>Related work</h2><p>a</article></div>": ["Related work", "a"],
        "<article><h2 id=related>Related</h2><p class=ad>buy<p>a<p class='x ad'>buy <b>now<div>b</div></article>": ["Related", "a", "b"],
        "<article><ul><li class=share>send<ul><li>x</ul>it<li>a</ul><p>b</article>": ["a", "b"],
        "<article><ul><li>a<li class=share>send</ul>b</article>": ["a", "b"],
        "<article><table><tr><td class=ad>buy<td>a<tr class=promo><td>buy<tr><td>b</table>c</article>": ["a", "b", "c"],
        "<article><dl><dt class=ad>buy<dd>a</dl><span class=ad>x<span>y</span>z</span>b</article>": ["a", "b"],
        "<article><div><div class=ad>never closed<p>buy</article><p>c": [],
        "<article><div>a<span class=ad>never closed</div>b</div>c</article><p>d": ["a", "b", "c"],
        "<form id=all><nav>menu</nav><div class=sidebar><main><p>a</main></div></form>": ["a"],
        "<main>a<form><article>b</article></form></main>": ["a", "b"],
        "<article>a</article><div class=related><article>teaser</article></div>": ["a"],
        "<main><p>a</main><div id=comments><article>nice</article></div>": ["a"],
        "<main><p>a<section class=related><article>teaser</article></section></main>": ["a"],
        "<article>a<article class=comment>nice</article><ol class=commentlist><li>nice</ol></article>": ["a"],
        "<article>a<div class=cookie-popup>ok?</div><div class=newsletter_box>mail</div><div hidden>x</div></article>": ["a"],
        "<article>see <a class=nav>the map</a> of<p style='overflow:hidden'>b</article>": ["see the map of", "b"],
    }
    for page, blocks in cases.items():
        assert page_text.blocks_of(page) == (True, blocks), page
    story = "a long story " * 50
    assert page_text.blocks_of(f"<div>{story}</div><article>teaser</article>") == (False, [story.strip(), "teaser"])
    assert page_text.blocks_of(f"<main><div>{story}</div><article>teaser</article></main>") == (True, [story.strip(), "teaser"])
    assert page_text.blocks_of("<p>a longer text<div class=related><article>teaser</article></div>") == (False, ["a longer text"])


def test_pages_without_an_article_lose_what_others_of_the_host_repeat(spark):
    frame = "<body><div>Welcome to the site of all the good things we sell</div><div>{}</div><div>Write to us at any time of the day or night</div>"
    pages = [(i, f"https://shop.example/{i}", frame.format(f"page {i} says what no other page says {i}")) for i in range(20)]
    pages.append((99, "https://alone.example/", frame.format("only one")))
    got = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string"), group_pages=10).collect()}
    assert all(got[i] == f"page {i} says what no other page says {i}" for i in range(20))
    assert got[99].startswith("Welcome") and "only one" in got[99]


def test_repeats_are_found_over_the_whole_host(spark):
    notice = "this shop is closed on all public holidays of the year"
    pages = [(i, f"https://shop.example/{i}", f"<p>only page {i} says {i}<p>{notice if i in (3, 40, 77) else i}") for i in range(80)]
    pages.append((99, "https://alone.example/", f"<p>{notice}"))
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.main_text(docs, group_pages=2).collect()}
    assert len(got) == 81 and got[99] == notice
    assert all(got[i] == f"only page {i} says {i}" for i in (3, 40, 77))


def test_repeated_runs_equal_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(60):
        words, pages = rng.integers(0, 3, 60), np.sort(rng.integers(0, 4, 60))
        run, want = int(rng.integers(1, 7)), np.zeros(60, bool)
        spots = [(tuple(words[i: i + run]), pages[i], i) for i in range(61 - run) if pages[i] == pages[i + run - 1]]
        for a, p, i in spots:
            want[i: i + run] |= any(a == b and p != q for b, q, _ in spots)
        assert (page_text.repeated_runs(words, pages, run) == want).all()
