"""Main text of pages: block reading, accuracy on unseen layouts, odd pages."""

from __future__ import annotations

import numpy as np
import pytest

from driftwood.llm import main_text, recurrent
from driftwood.llm.page_blocks import read_blocks
from driftwood.llm.page_layouts import PageMaker


@pytest.fixture(scope="module")
def weights(spark):
    return main_text.fit_in_task(spark)


def test_blocks():
    html = """<p class="Top-Ad x">a &amp;&nbsp;b<br>c <b>d</b>\n <p>e<!-- no --><script>var t = "</p>";</script>
              <ul><li><a href=x>f g</a><li>h</ul>i<style>p{}</style><td>j</td></div>k"""
    found = read_blocks(html)
    assert [b.text for b in found] == ["a & b c d", "e", "f g", "h", "i", "j", "k"]
    assert found[0].path == ("<p>", "top", "ad", "x") and found[2].path == ("<ul>", "<li>")
    assert [b.linked for b in found] == [0, 0, 1, 0, 0, 0, 0]
    assert read_blocks(None) == read_blocks("<p> </p>") == []


def test_gradient_equals_differences():
    draw = np.random.default_rng(1)
    weights = {k: w.astype(float) for k, w in recurrent.new_weights(draw, 5, 3).items()}
    x, lengths, labels = draw.normal(size=(9, 5)), np.array([2, 4, 3]), draw.integers(0, 2, 9)

    def loss(w):
        p = recurrent.chance(w, {way: x @ w[f"{way}_in"] for way in ("forward", "backward")}, lengths)
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    found = recurrent.gradient(weights, x, lengths, labels)
    for name, values in weights.items():
        at = tuple(n - 1 for n in values.shape)
        step = np.zeros_like(values)
        step[at] = 1e-2
        slope = (loss(weights | {name: values + step}) - loss(weights | {name: values - step})) / 2e-2
        assert abs(slope - found[name][at]) < 1e-4


def test_unseen_layouts(weights):
    maker = PageMaker(99)
    pages = [maker.page() for _ in range(300)]
    found = main_text.main_blocks([blocks for blocks, _ in pages], weights)
    right = total = 0
    for (blocks, labels), kept in zip(pages, found):
        kept = set(map(id, kept))
        right += sum((id(b) in kept) == label for b, label in zip(blocks, labels))
        total += len(blocks)
    assert right / total > 0.98


def test_pages(spark, weights):
    # Made-up pages.
    article = "<article><h1>Rain</h1><p>It rained  all\nday &amp; night.</p><div class='ad'>Buy boots</div><p>Then it stopped.</p></article>"
    html = f"<html><head><title>Rain</title></head><body><nav><a href=/>Home</a></nav>{article}<footer>&copy; us</footer></body></html>"
    text = "Rain\n\nIt rained all day & night.\n\nThen it stopped."
    long = html.replace("Then it stopped.", "wet " * 200_000)
    rows = [(1, html, "old", 1), (1, html, "old", 1), (2, None, None, None), (3, "", "", 3), (None, long, "", 4),
            (4, "<nav><a href=/>Home</a></nav>", "", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, Text string, main_text int")
    out = main_text.extract_main_text(pages, weights=weights)
    assert out.columns == ["page_id", "html", "main_text", "text"]
    got = out.select("page_id", "text").collect()
    assert sorted(r.text for r in got if r.page_id) == ["", "", "", text, text]
    assert [len(r.text) for r in got if r.page_id is None] == [len(text) - 16 + 799_999]
    assert main_text.extract_main_text(pages.limit(0), weights=weights).count() == 0
