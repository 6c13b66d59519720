"""Page text and near-duplicate embeddings on small made-up rows."""

import time

import numpy as np
import pytest

from reelsight.llm.components import connected_components
from reelsight.llm.embedding_dedup import lattice_cells, near_duplicates, nearest_e8, shortest_e8
from reelsight.llm.html_text import extract_text, page_text


def test_blocks_lists_and_tables_keep_their_layout():
    page = """<title>no</title><h1>Head</h1><p>One<p>two &amp; <b>bold</b>text<br>next
        <ul><li>a<li>b<ol><li>c<li>d</ol></ul>
        <table><tr><th>Name<th>Qty<tr><td>Apples<td>3</table>end"""
    assert page_text(page) == ("Head\n\nOne\n\ntwo & boldtext\nnext\n\n- a\n- b\n  1. c\n  2. d\n\n"
                               "Name    Qty\nApples  3\n\nend")


def test_hidden_text_is_left_out():
    page = """<style>.x, #y {display: none}</style><p hidden>1</p><p style="visibility:hidden">2</p><i class="a x">3</i>
        <i id=y>4</i><script>"</p>5"</script><noscript>6</noscript><!-- 7 -->8<![if z]>9"""
    assert page_text(page) == "89"


def test_styles_for_other_media_hide_nothing():
    for media in ("print", "(max-width: 600px)", "screen and (max-width:40em)", "not all", "(width < 500px)", "print, (orientation: portrait)"):
        assert page_text(f"<style>@media {media}{{.a{{display:none}} .b{{color:red}}}}</style><p class=a>seen") == "seen", media
        assert page_text(f"<style media='{media}'>.a{{display:none}}</style><p class=a>seen") == "seen", media
    for media in ("screen", "(min-width: 600px)", "only screen and (min-width:40em)", "not print", "(500px <= width)", "print, (hover)",
                  "not (max-width: 600px)", "(orientation: landscape) and (not (width < 500px))"):
        assert page_text(f"<style>@media {media}{{.a{{display:none}}}}</style><p class=a>no<p>seen") == "seen", media


def test_later_rules_replace_earlier_ones():
    assert page_text("<style>.a{display:none} @media (min-width:9em){.a{display:block}}</style><p class=a>seen") == "seen"
    assert page_text("<style>/* } */ .a{color:red;display:none} .a{visibility:visible}</style><p class=a>no<p>seen") == "seen"


def test_the_end_of_the_head_may_be_left_out():
    assert page_text("<html><head><title>t</title><p>text") == "text"
    assert page_text("<head><meta charset=utf-8><style>.a{display:none}</style>\n text<i class=a>no</i><p>more") == "text\n\nmore"


def test_broken_and_deep_pages():
    assert page_text("</p></table><td>a</td><b>b<li>c") == "a\nb\n- c"
    assert page_text("<div>" * 20_000 + "deep") == "deep"
    assert page_text("a <") == "a <" and page_text(None) == "" == page_text("")


def test_every_page_has_a_text(spark):
    pages = spark.createDataFrame([(1, "<p>x", "old"), (2, None, "old"), (2, "", None)], "page_id long, html string, text string")
    assert sorted((r.page_id, r.text) for r in extract_text(pages).collect()) == [(1, "x"), (2, ""), (2, "")]
    assert extract_text(pages.limit(0)).count() == 0


def test_nearest_lattice_point_has_no_closer_neighbour():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 3
    point = nearest_e8(x)
    away = ((x[:, None] - point[:, None] - shortest_e8()) ** 2).sum(axis=2).min(axis=1)
    assert len(shortest_e8()) == 240 and (((x - point) ** 2).sum(axis=1) <= away + 1e-9).all()


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("reelsight.llm.cells.CELL_ROWS", 30)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:1] + 0.04 * draw.normal(size=(120, 16)), centres[5:9] * 2, centres[:1], centres[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0, 2.0]), (None, [3.0, 1.0])]
    table = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<double>, kept string")
    found = {r.vec_id: r for r in near_duplicates(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert len(found) == len(rows) + len(odd)
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 906))
    assert all(found[i].component_id == np.flatnonzero(near[i])[0] for i in range(len(rows)))
    assert near_duplicates(table.limit(0)).count() == 0


def test_every_pair_that_shares_a_cell_is_linked(spark):
    draw = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, b = unit(draw.normal(size=(600, 64))), draw.normal(size=(600, 64))
    b = unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    both = np.concatenate([a, 0.901 * a + np.sqrt(1 - 0.901 ** 2) * b])
    home, visited = lattice_cells(both)
    cells = [set(row) for row in np.concatenate([home, visited.reshape(len(home), -1)], axis=1).tolist()]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(both)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicates(table).collect()}
    assert [found[i] for i in range(600)] == [int(bool(cells[i] & cells[i + 600])) for i in range(600)]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (203, 202), (202, 203)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 202: 202, 203: 202}


@pytest.mark.parametrize("html, text", [
    ('<p style="backface-visibility:hidden">seen', "seen"),
    ("<pre>def <b>foo</b>(x):\n    <i><b><u>return</u></b></i>  x\n\n</pre>after", "def foo(x):\n    return  x\n\nafter"),
    ("<pre>\na<br>b<div>c</div>d</pre>", "a\nb\nc\nd"),
    ('<div style="visibility:hidden">no<p style="visibility:visible">yes</p>no</div>', "yes"),
    ('<div style="display:none">no<p style="display:block;visibility:visible">no</p></div>yes', "yes"),
    ("<style>.a{visibility:hidden}.b{visibility:visible}</style><div class=a>no <b class=b>yes</b></div>", "yes"),
    ("<div hidden><div>no</div>no</div>yes", "yes"),
    ("<style>.a{display:none}</style><p class=a style='display:block'>yes", "yes"),
])
def test_hidden_and_preformatted_text(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("start", ["<div>", "<p><button><div>", "<ul><li>", "<b>", "<pre><span>"])
def test_deeply_nested_pages_take_little_time(start):
    begin = time.process_time()
    assert page_text(start * 50_000 + "end").endswith("end")
    assert time.process_time() - begin < 30
