import itertools

import numpy as np
import pytest

from shopwright.llm import html_text, page_layouts

# A page made up for the test, with every kind of boilerplate.
PAGE = """<!DOCTYPE html><html><head><title>Walk</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body>
<div class="cookie-banner"><p>We use cookies to make this site work. Accept them or leave.</p><button>Accept</button></div>
<header><a href="/">The Daily Walk</a></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<article><h1>A walk &amp; a\n  talk</h1><p>We left   early&nbsp;that day.<br>It was cold &lt;5&deg;.
<p>The <b>river</b> was <a href="/r">frozen</a>, and nobody was about.</p>
<div class="ad">Buy warm boots today at half the price!</div>
<ul><li>Bread<li>Tea</ul><p>We came home late.</article>
<aside><h3>Related</h3><ul><li><a href="/c">Ten more walks</a></li></ul></aside>
<section id="comments"><h2>Comments</h2><div><p>Lovely story, I have walked there myself many times and it never gets old.</p></div></section>
<form><label>Mail</label><input name="m"><button>Subscribe</button></form>
<footer>&copy; The Daily Walk. All rights reserved.</footer></body></html>"""
TEXT = """A walk & a talk
We left early that day. It was cold <5°.
The river was frozen, and nobody was about.
Bread
Tea
We came home late."""


@pytest.fixture(scope="module")
def model():
    return html_text.fit(html_text.marked_pages())


def test_main_text_of_a_page(model):
    assert html_text.main_texts(model, [PAGE]) == [TEXT]
    plain = PAGE.replace("article>", "div>").replace("<header>", '<div class="header">').replace("</header>", "</div>")
    assert html_text.main_texts(model, [plain]) == [TEXT]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<div><svg><path d='M0'>x<g></div>after", ["after"]),
        ("<svg><path d='M0'/>x<article>shown<p>too</article>", ["shown", "too"]),
        ("<svg><title>x</title><foreignObject><div>x</div></foreignObject>x</svg>shown", ["shown"]),
        ("<p><a href='/'><svg><path></a>shown", ["shown"]),
        ("<div><object><div>x</div>x</div><p>shown", ["shown"]),
        ("<section><canvas>x</section><p>shown", ["shown"]),
        ("<div><noscript><img src='x'>x</div><p>shown", ["shown"]),
        ("<head><noscript>x<body><p>shown", ["shown"]),
        ("<ul><li>a<video>x<li>b <video><ul><li>x</ul></video>c</ul>", ["a", "b c"]),
        ("<article><p>a<canvas>x<p>b<p>c</article>", ["a", "b", "c"]),
        ("<div><script/>'</div>' x</script>shown</div>", ["shown"]),
        ("<div><svg><style/><path/></svg>shown<object><p>x</p></b></object> too</div>", ["shown too"]),
    ],
)
def test_skipping_ends_with_the_element_around(page, texts):
    assert [t for t in html_text.read_pages([page]).texts if t] == texts


def test_names_are_read_to_their_end():
    long = html_text.read_pages([f"<div class='{'px-4 ' * 100}' id='comments'>a</div>"])
    short = html_text.read_pages(["<div id='comments'>a</div>"])
    assert (long.features == short.features).all()


def test_unseen_layouts(model):
    pages = [page_layouts._Layout(seed).page() for seed in range(9000, 9200)]
    forest = html_text.read_pages(pages)
    right = (html_text.marginals(model, forest)[0] >= 0.5) == ~forest.marked
    assert right[[t is not None for t in forest.texts]].mean() > 0.98


def test_messages_match_all_labellings():
    rng = np.random.default_rng(1)
    model = html_text.Model(rng.normal(size=html_text.FEATURES), rng.normal(size=(3, 2, 2)) * 2)
    forest = html_text.read_pages(["<div>a<p>b</p></div><nav>c</nav>", "d"])
    n, kinds, good = len(forest.texts), html_text.tie_kinds(forest.features), forest.features @ model.weights
    total, chance = 0.0, np.zeros(n)
    for way in itertools.product((0, 1), repeat=n):
        below = [i for i in range(n) if forest.parents[i] >= 0]
        weight = np.exp(good @ np.array(way) + sum(model.ties[kinds[i], way[forest.parents[i]], way[i]] for i in below))
        total, chance = total + weight, chance + weight * np.array(way)
    assert np.allclose(html_text.marginals(model, forest)[0], chance / total)


def test_odd_pages(spark):
    given = [None, "", "Just a few plain words.", "<p>unclosed <b>bold", "</div></p>", "<div>" * 3000 + "deep text here.", "<!-- only -->"]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate([*given, PAGE, PAGE])], "page_id long, url string, html string, text string")
    rows = {r.page_id: r for r in html_text.extract_text(pages).collect()}
    assert [rows[i].text for i in (0, 1, 4, 6)] == [""] * 4
    assert rows[3].text == "unclosed bold" and rows[2].text == given[2] and rows[7].text == rows[8].text == TEXT
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert html_text.extract_text(pages.limit(0)).count() == 0
