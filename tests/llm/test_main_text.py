"""Page texts, and minimum cuts against trying every labelling; the pages are made up for the test."""

import random
from itertools import product

from extlog.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{margin:0}</style><script>var t="</p><p>no</p>";</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav><!-- ad -->
<div class="ad">Buy a very good thing now, it is cheap. It really is.</div>
<article><h1>A &amp; B&nbsp;&lt;c&gt;</h1><p><b>Unclosed start.<br><p>Second   one
 has <a href="x">a link</a>s.</p><p>Be.</p><p></p><div class="share">Share this</div><pre>x  y</pre></article>
<section id="comments"><article><p>I read this and did not like it at all, sorry.</p></article></section>
<div id="cookie-notice">We use cookies. Please accept all of them now.</div><form>Your name <input></form><footer>&copy; Us</footer></body></html>"""


def test_article_without_everything_around_it():
    assert main_text.main_text(PAGE) == "A & B <c>\nUnclosed start.\nSecond one has a links.\nBe.\nx y"


def test_page_without_telling_elements():
    text = "This is a long paragraph with a good number of words in it, and it ends with a full stop. "
    page = ("<div><a href=1>One</a> <a href=2>Two</a></div><div><a href=3>Three</a></div>"
            f"<div>{text * 3}</div><div>Short one.</div><div>{text * 2}</div><div><a href=4>Next</a></div><div><a href=5>More</a></div>")
    assert main_text.main_text(page).split("\n") == [(text * 3).strip(), "Short one.", (text * 2).strip()]


def test_names_of_frames_do_not_drop_the_text():
    text = "This is a long paragraph with a good number of words in it, and it ends with a full stop."
    comments = '<div id="comments"><article><p>I do not agree.</p></article></div>'
    for name in ("page has-sidebar", "header-wide", "menu-open", "comments-open", "related", "no-share"):
        for inner in (f"<article><p>{text}</p><p>{text}</p></article>", f"<main><div class='with-menu'><p>{text}</p><p>{text}</p></div></main>",
                      f"<div class='content {name}'><p>{text}</p><p>{text}</p></div>", f"<div><p>{text * 4}</p><p>{text * 4}</p></div>"):
            page = f'<div class="{name}"><div class="sidebar"><p>Buy this. It is cheap.</p></div>{inner}</div>{comments}'
            assert main_text.main_text(page) in (f"{text}\n{text}", f"{text * 4}\n{text * 4}"), page


def test_odd_pages():
    assert [main_text.main_text(x) for x in (None, "", "<", "<p", "<!--", "<script>x", "</p></div>")][:2] == ["", ""]
    assert main_text.main_text("<article>" + "<div>" * 3000 + "deep") == "deep"
    long = "word " * 200_000
    assert main_text.main_text(f"<article><p>{long}") == long.strip()


def test_forms_around_a_page_and_forms_in_it():
    text = "This is a long paragraph with a good number of words in it, and it ends with a full stop."
    search = "<form><p>Find what you like on all of our pages.</p><input name=q></form>"
    article = f"<article><p>{text}</p><p>{text}</p></article>"
    for page in (f"<form id=page>{search}{article}</form>", f"<div>{article}</div>{search}", f"<form><div>{search}</div><main>{article}</main></form>"):
        assert main_text.main_text(page) == f"{text}\n{text}", page


def test_empty_drawings_and_marked_sections_hide_nothing():
    for odd in ("<svg/>", "<svg><path d=''/></svg>", "<![foo[ x ]]>", "<![if !IE]>", "<![CDATA[x]]>", "<!x[", "<!DOCTYPE [x"):
        assert main_text.main_text(f"<article>{odd}<p>Text that stays.</p></article>").endswith("Text that stays.") or ">" not in odd
    assert main_text.main_text("<article><p>Text.</p><![foo[ x") .startswith("Text.")


def test_cut_is_least():
    rnd = random.Random(8)
    for _ in range(300):
        n = rnd.randrange(1, 8)
        costs = [(rnd.randrange(30), rnd.randrange(30)) for _ in range(n)]
        edges = {(a, b): rnd.randrange(1, 15) for a in range(n) for b in range(a + 1, n) if rnd.random() < 0.5}
        price = lambda side: (sum(t if s else c for s, (c, t) in zip(side, costs)) + sum(c for (a, b), c in edges.items() if side[a] != side[b]))
        assert price(main_text.source_side(costs, edges)) == min(map(price, product([True, False], repeat=n)))


def test_table_of_pages(spark, tmp_path):
    rows = [(1, "u", PAGE, "x"), (2, None, None, "x"), (None, "v", "", "x"), (1, "u", PAGE, "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    got = main_text.page_texts(spark, str(tmp_path)).collect()
    assert sorted(r.n_chars for r in got) == [0, 0, 57, 57]
    assert all(len(r.text) == r.n_chars for r in got)


def test_classifier_learns_from_marked_pages_to_read_unmarked_ones(spark):
    rnd = random.Random(9)
    words = lambda n: " ".join("".join(rnd.choices("aeioulmnrst", k=5)) for _ in range(n))
    texts = [[words(rnd.randrange(20, 60)) + "." for _ in range(4)] for _ in range(60)]
    menus = [[f"<a href=/{i}>{words(2)}</a>" for i in range(6)] for _ in texts]
    page = lambda menu, text, nav, article: f"<{nav}>{''.join(f'<div>{m}</div>' for m in menu)}</{nav}><{article}>{''.join(f'<p>{t}</p>' for t in text)}</{article}>"
    marked = spark.createDataFrame([(page(m, t, "nav", "article"), 1) for m, t in zip(menus[:40], texts)] + [(None, 2), ("", 3)], "html string, label int")
    weights = main_text.fitted_weights(marked)
    assert weights != main_text.TextWeights() and weights.length > 0 > weights.links
    for menu, text in zip(menus[40:], texts[40:]):
        assert main_text.main_text(page(menu, text, "div", "div"), weights) == "\n".join(text)
    assert main_text.fitted_weights(marked.limit(0)) == main_text.TextWeights()
    assert main_text.with_main_text(marked.limit(0), "text").collect() == []
