"""Which text of a page is shown, also where its markup is broken."""

from __future__ import annotations

import pytest

from starmart.llm.page_blocks import blocks
from starmart.llm.page_text import block_vectors


@pytest.mark.parametrize(("html", "texts"), [
    ("<nav><svg class='icon'/>Menu</nav><p>Text</p><svg><path d='M0'/></svg>", ["Menu", "Text"]),
    ("<nav><select><option>One<option>Two</nav><article><p>Text</p></article>", ["Text"]),
    ("<body><object data='a'><article><p>Text</p></article></body>", ["Text"]),
    ("<div><noscript></div><p>Text</p><noscript><p>No</p></noscript><p>More</p>", ["Text", "More"]),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>", ["So x=2 holds"]),
    ("<p>Save <svg><title/><g><text>No</text></g></svg>now<template><li>No</li></template>!</p>", ["Save now!"]),
    ("<svg><p>One<br/>two</p>", ["One two"]),
    ("<title>No</title><textarea><p>No</textarea><script>'<p>'</script><iframe><p>No</p></iframe><p>Text", ["Text"]),
])
def test_hidden_elements_take_no_other_text_along(html, texts):
    assert [block.text for block in blocks(html)] == texts


def test_many_elements_left_open_cost_no_more_than_their_number():
    found = blocks("<div><i>word</b>" * 20_000)
    assert len(found) == 20_000 and found[-1].element.depth == 19_999
    assert block_vectors(found).shape[0] == 20_000
