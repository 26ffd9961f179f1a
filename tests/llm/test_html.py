import random
import time

import numpy as np
import pytest

from thermocline.llm.html import Extractor, Page, decode, extract_text, training_page


@pytest.fixture(scope="module")
def extractor():
    return Extractor()


def test_held_out_layouts(extractor):
    r = random.Random(99)
    pages = [training_page(r) for _ in range(300)]
    got = extractor.extract([h for h, _ in pages])
    assert sum(g == " ".join(t.split(" ")) for g, (_, t) in zip(got, pages)) > 0.85 * len(pages)


def test_made_up_pages(extractor):
    article = "<h1>A &amp; B</h1><p>First  <b>bold</b>\ntext, and more of it.<br>Next&nbsp;line &#233;<p>Second; 1 < 2."
    text = "A & B\nFirst bold text, and more of it. Next line é\nSecond; 1 < 2."
    around = [
        ('<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
         '<!-- <p>no</p> --><div class="ad">Buy it now.</div><article>', "</article><footer>&copy; us</footer></body></html>"),
        ('<header><a href="/">Site</a></header><div class="cookie-notice">We use cookies.</div><main>',
         '</main><aside class="sidebar"><ul><li><a>x</a></li></ul></aside><section id="comments"><div class="comment"><p>Nice one, thanks for this text.</p></div></section>'),
    ]
    assert extractor.extract([a + article + b for a, b in around]) == [text, text]


def test_parser_and_decoding():
    page = Page("<div>a<p>b<i>c</i><p>d</div>e<ul><li>f<li>g</ul><p title='>'>h</p><script>x")
    assert [("".join(t), page.tag[n]) for n, t, _ in page.runs] == [
        ("a", "div"), ("bc", "p"), ("d", "p"), ("e", "#page"), ("f", "li"), ("g", "li"), ("h", "p")]
    assert decode([-1, 0, 1, 1, 0], np.array([-1.0, -5, 0.3, -5, 5])) == [False, False, False, False, True]


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (2, "u", "", 0), (2, "u", "", 0), (None, "u", "<<<>&&#0;<p", 0), (4, "u", "<article><p>" + "word, " * 100_000, 0)]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert len(got) == 5 and all(r.n_chars == len(r.text) for r in got)
    assert {r.page_id: r.n_chars for r in got if r.page_id} == {1: 0, 2: 0, 4: 599_999}
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("inside, wanted", [
    ('<p class="a"">The first of them.</p>', "The first of them."),
    ("<p title=it's>One of them.</p><p>It's the second.</p>", "One of them.\nIt's the second."),
    ('<p title="x>No quote ends here.</p>', "No quote ends here."),
    ("<!--><p>After an empty comment.</p><!-- <p>no</p> --!>", "After an empty comment."),
    ("<svg/><p>After a picture.</p><object><p>Unclosed.</p>", "After a picture.\nUnclosed."),
    ('<ul><li><a href="/a">First link of it</a></li><li><a href="/b">Second link</a></li><li><a href="/c">Third</a></li></ul>', "First link of it\nSecond link\nThird"),
])
def test_broken_markup_and_linked_lists(extractor, inside, wanted):
    page = ("<body><nav><ul><li><a href=/>Home</a></li><li><a href=/b>News</a></li></ul></nav><article><h1>A title</h1>"
            f"{inside}<p>The last paragraph, of some length, ends here.</p></article><footer>c us</footer></body>")
    assert extractor.extract([page]) == [f"A title\n{wanted}\nThe last paragraph, of some length, ends here."]


def test_pages_without_a_frame(extractor):
    assert extractor.extract(["<p>Only a paragraph here.</p>", "Only text.", "<p>cut off <b"]) == ["Only a paragraph here.", "Only text.", "cut off"]


@pytest.mark.parametrize("unit", ["<a ", "<h1>", "<td>", "<p a='", "<!", "<!--", "<svg>", "</p x", '<b id="', "<"])
def test_time_grows_with_the_page(unit):
    def seconds(size):
        start = time.process_time()
        Page(unit * (size // len(unit)))
        return time.process_time() - start

    assert seconds(1_000_000) < 40 * max(seconds(100_000), 0.02)
