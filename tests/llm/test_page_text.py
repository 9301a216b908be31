"""Extraction on pages held out from training, and on broken markup; all pages are invented."""

import pytest

from tallyscope.llm.page_examples import labelled_pages
from tallyscope.llm.page_text import extract_text, learn_extraction, read_blocks


@pytest.fixture(scope="module")
def model():
    return learn_extraction(labelled_pages(300))


def test_held_out_pages(model):
    pages = labelled_pages(200, seed=77)
    right = sum(model.main_text(html) == " ".join(" ".join(main).split()) for html, main in pages)
    assert right >= 0.97 * len(pages)


def test_blocks_of_broken_markup():
    html = '<!DOCTYPE html><title>no</title><style>p{}</style><script>var t="</p>";</script><p><b>One &amp;&nbsp;\n two<br>three<!-- x --><p>fo<i>u</i>r</b></div>&lt;five<li>six'
    assert [block.text for block in read_blocks(html)] == ["One & two", "three", "four", "<five", "six"]
    assert read_blocks("") == read_blocks("<") [1:] == []


def test_formulas_stay_in_their_block(model):
    formula = "<math><mrow><msup><mi>x</mi><mn>2</mn></msup><mspace/><mo>=</mo><mfrac><mi>a</mi><mi>b</mi></mfrac></mrow></math>"
    page = f"<nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>We know that {formula} holds here.</p></article><footer>&copy; us</footer>"
    assert [block.text for block in read_blocks(page)] == ["Home", "Title", "We know that x2=ab holds here.", "© us"]
    assert model.main_text(page) == "Title We know that x2=ab holds here."


def test_on_a_table(spark, model):
    page = '<nav><a href="/">Home</a></nav><div class="ad">Buy this now.</div><article><h1>Title</h1><p>Some text is here.</p></article><footer>&copy; us</footer>'
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a>x</a></nav>"), (1, page), (5, "<article><p>" + "word " * 100_000 + "</article>")]
    pages = spark.createDataFrame([(i, h, "x") for i, h in rows], "page_id int, html string, text string")
    found = sorted((r.page_id, r.text) for r in extract_text(pages, model, ["page_id"]).collect())
    assert found == [(1, "Title Some text is here.")] * 2 + [(2, ""), (3, ""), (4, ""), (5, ("word " * 100_000).strip())]
    assert extract_text(pages.limit(0), model, ["page_id"]).collect() == []
