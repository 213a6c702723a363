"""Main text of made-up pages, with a labeller trained on the corpus's pages."""

import numpy as np
import pytest

from ledgerlane.llm.html_text import Block, BlockLabeller, extract_text, padded, read_blocks, train, vectors

FIRST = "The council met on Monday to discuss the new bridge over the river."
SECOND = "Work will start in spring & take two years, said the mayor."


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))


PAGES = {
    "known layout": f"""<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>
        <div class="ad">Buy the best shoes here.</div><article><h1>New bridge</h1><p>The <b>council</b> met on
        Monday   to discuss the new bridge over the river.</p><p>Work will start in spring &amp; take two years, said the mayor.
        <script>var x = "<p>no</p>";</script></article><footer>&copy; example</footer></body></html>""",
    "head left open, things inside paragraphs": f"""<html><head><title>T</title><meta name=a><body><header><a href=x>Start</a></header>
        <article><h1>New <svg><text>x</text></svg>bridge</h1><p>{FIRST[:20]}<script>track("<p>")</script>{FIRST[20:]}</p>
        <p>Work will start<link rel=x><button>Share</button> in spring &amp; take two years, said the mayor.</p></article></html>""",
    "no article tag": f"""<body><div class="header"><a href=x>Start</a></div><div class="cookie-notice">We use cookies.</div>
        <div class="content"><h1>New bridge</h1><p>{FIRST}</p><p>{SECOND.replace("&", "&#38;")}</p></div>
        <div class="sidebar"><ul><li><a href=y>More news</a></li></ul></div>
        <section id="comments"><p>I do not like this bridge at all.</p></section></body>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_without_surroundings(spark, model, name):
    pages = spark.createDataFrame([(1, PAGES[name], "old")], "page_id long, html string, text string")
    assert extract_text(pages, model).first().text == f"New bridge\n\n{FIRST}\n\n{SECOND}"


def test_odd_pages(spark, model):
    long = "<article>" + f"<p>{FIRST}</p>" * 3000 + "</article>"
    pages = [(1, None), (2, ""), (3, "<p"), (4, "<html><body><nav><ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul></nav></body></html>"), (5, "</div></p><!-- x"), (6, long), (6, long)]
    found = extract_text(spark.createDataFrame(pages, "page_id long, html string"), model).collect()
    assert [r.text for r in found[:2]] == ["", ""]
    assert found[3].text == ""
    assert found[5].text == found[6].text == "\n\n".join([FIRST] * 3000)
    empty = spark.createDataFrame([], "page_id long, html string")
    assert extract_text(empty, train(empty)).collect() == []


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = BlockLabeller()
    model.gates = [w.astype(float) for w in model.gates]
    x, mask = padded([rng.normal(size=(n, model.gates[0].shape[0] - 17)).astype(np.float32) for n in (4, 2)])
    labels = (rng.random(mask.shape) < 0.5).astype(float)

    def loss():
        likely = model.likely(x, mask)
        return -(np.log(np.where(labels == 1, likely, 1 - likely)) * mask).sum() / mask.sum()

    gradients = model.gradients(x, mask, labels)
    for way in range(2):
        for place in [(0, 3), (130, 20), (-1, 40)]:
            kept = model.gates[way][place]
            model.gates[way][place] = kept + 1e-3
            above = loss()
            model.gates[way][place] = kept - 1e-3
            slope = (above - loss()) / 2e-3
            model.gates[way][place] = kept
            assert gradients[way][place] == pytest.approx(slope, abs=1e-4)


def test_every_word_of_a_long_block_counts():
    words = ["bridge"] * 200
    before = vectors([Block(" ".join(words), frozenset(), 0.0)])
    for at in (1, 77, 198):
        changed = [*words[:at], "river", *words[at + 1 :]]
        assert (vectors([Block(" ".join(changed), frozenset(), 0.0)]) != before).any()


def test_head_ends_where_the_body_begins():
    for start in ("<head><title>no</title>", "<head><style>no</style></head>", "<head><meta a=b>", ""):
        for body in ("<p>yes</p>", "<body><div>yes", "yes", "<br>yes", "<b>yes</b>"):
            assert [b.text for b in read_blocks(start + body)] == ["yes"]
