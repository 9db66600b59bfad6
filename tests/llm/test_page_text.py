import numpy as np
import pytest

from storeroom.llm.labelled_pages import labelled_pages
from storeroom.llm.page_blocks import page_blocks
from storeroom.llm.page_text import EDGES, FEATURES, LayoutModel, Trees, learn_layout, main_texts, page_texts

PROSE = "The river rises in the hills and runs for two days before it meets the sea, as every child here knows. "


@pytest.fixture(scope="module")
def model():
    return learn_layout()


def texts(html):
    return [b.text for b in page_blocks(html) if b.text is not None]


def test_blocks_follow_the_markup():
    assert texts("<p>One <b>two</b>\n\t three<br>four<p>five &amp; s&eacute;x &lt;p&gt;") == ["One two three four", "five & séx <p>"]
    assert texts("<script>var a='<p>no</p>'</script><style>p{}</style>yes<!-- <p>no</p> --><textarea><p>no</textarea>") == ["yes"]
    assert texts("a < b <p class='x>y'>c</p></p></div>d<hr>e<p") == ["a < b", "c", "d", "e"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>") == ["a", "b", "c", "d"]
    assert texts("") == texts("<p> &nbsp; </p>") == texts("<!-- never closed <p>a</p>") == texts("<script>never closed") == []
    depths = {b.text: b.depth for b in page_blocks("<table><tr><td>a</div><td>b<tr><td><p>c</table>d")}
    assert depths["a"] == depths["b"] and depths["d"] == 1


def test_odd_markup_is_read_in_linear_time():
    for html in ("<div>" * 100_000 + "x", "<a href='" * 50_000, "<" * 200_000, "<p " * 100_000, "<!--" * 100_000, "</" * 100_000, "<b>x<p>" * 50_000):
        assert len(page_blocks(html)) > 0
    assert texts("<div>" * 3000 + "in" + "</div>" * 3000 + "out") == ["in", "out"]


def test_marginals_equal_summing_over_all_states():
    draw = np.random.default_rng(3)
    parent = np.array([-1, 0, 1, 1, 0, 4, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 2, 3, 3])
    trees = Trees(parent, depth, draw.integers(0, EDGES, len(parent)), draw.normal(size=(len(parent), len(FEATURES))))
    layout = LayoutModel(draw.normal(size=len(FEATURES)), draw.normal(size=(EDGES, 2, 2)))
    total, main = 0.0, np.zeros(len(parent))
    for code in range(1 << (len(parent) - 1)):
        state = np.array([0] + [code >> i & 1 for i in range(len(parent) - 1)])
        energy = state @ (trees.features @ layout.weights) + sum(layout.edges[trees.edge[i], state[parent[i]], state[i]] for i in range(1, len(parent)))
        total += np.exp(energy)
        main += np.exp(energy) * state
    assert np.allclose(layout.marginals(trees)[0], main / total)


def test_furniture_goes_and_the_article_stays(model):
    page = f"""<!doctype html><html><head><title>T</title></head><body><div class="cookie-banner"><p>We use cookies. {PROSE}</p></div>
      <header><a href="/">Home</a><form><input name=q><button>Search</button></form></header>
      <nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul></nav>
      <div class="layout"><div class="post-content"><h1>The river</h1><p>{PROSE * 2}</p><p>Short.</p><p>See <a href="/c">the map</a> too.</p>
      <div class="ad">{PROSE}</div><p>{PROSE}</p></div><div class="sidebar"><h3>Popular</h3><p>{PROSE}</p></div></div>
      <section id="comments"><div class="comment"><p>I liked it. {PROSE}</p></div></section><footer>&copy; me</footer></body></html>"""
    line = PROSE.strip()
    assert main_texts([page], model) == [f"The river\n{line} {line}\nShort.\nSee the map too.\n{line}"]


def test_accuracy_on_pages_not_learned_from(model):
    """Characters of main text found, and those wrongly taken for it, over made-up pages of other seeds."""
    found = wrong = wanted = 0
    for html in labelled_pages(150, seed=77):
        blocks, main = page_blocks(html), []
        for b in blocks:
            main.append("data-main=1" in b.attributes or ("data-main=0" not in b.attributes and b.parent >= 0 and main[b.parent]))
        kept = main_texts([html], model)[0].split("\n")
        for b, is_main in zip(blocks, main, strict=True):
            if b.text:
                wanted += len(b.text) * is_main
                found += len(b.text) * (is_main and b.text in kept)
                wrong += len(b.text) * (not is_main and b.text in kept)
    assert found / wanted > 0.98 and wrong / wanted < 0.02


def test_every_row_has_a_result(spark, model):
    article = f"<article><h1>É</h1><p>{PROSE}</p></article>"
    rows = [(1, "u", None), (2, None, ""), (3, "u", "no tags"), (4, "u", article), (4, "u", article), (None, "u", "<nav>a</nav>"),
            (5, "u", f"<article>{'<p>Some words of a very long page.</p>' * 40_000}</article>")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    result = page_texts(table, model)
    assert result.columns == ["page_id", "url", "text", "n_chars"]
    got = result.collect()
    assert len(got) == len(rows) and all(len(r.text) == r.n_chars for r in got)
    by_id = {r.page_id: r.text for r in got}
    assert by_id[1] == by_id[2] == by_id[None] == "" and by_id[4] == f"É\n{PROSE.strip()}" and by_id[5].count("\n") == 39_999
    assert page_texts(table.limit(0), model).count() == 0
