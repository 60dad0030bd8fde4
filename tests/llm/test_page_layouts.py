"""Main text of pages in layouts whose class names the network isn't trained on, and of malformed pages. All pages are made up."""

import time

import pytest

from simsight.llm.html_blocks import blocks_of
from simsight.llm.page_text import trained_labeller

HEADING = "Council approves new bridge"
PARAGRAPHS = [
    "The town council approved the new bridge on Monday after two years of debate about its cost.",
    "Residents of the northern district had asked for a second crossing since the old one was damaged by a flood.",
    "Work will begin in spring, and the engineers expect that traffic can use the bridge within eighteen months.",
]
P = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
DIVS = "".join(f"<div class=txt>{text}</div>" for text in PARAGRAPHS)
LINKED = P.replace("bridge", "<a href=/x>bridge</a>")
H = f"<h1>{HEADING}</h1>"
MENU = "<ul><li><a href=/>Main page</a></li><li><a href=/c>Contents</a></li><li><a href=/r>Random</a></li></ul>"
COMMENTS = """<h3>2 Comments</h3><div>Ann 3 days ago</div><p>I like this idea very much.</p><div><a href=#>Reply</a></div>
<div>Bob 2 days ago</div><p>It costs too much for us.</p><div><a href=#>Reply</a></div>"""
COOKIES = "<p>We use cookies to improve your experience on our site. Accept all cookies or change your settings.</p>"
LAYOUTS = {
    "plain nested divs": f"<body><div><div><a href=/>Home</a> <a href=/n>News</a></div><div><div>{H}{P}</div></div><div>Copyright 2020. All rights reserved.</div></div>",
    "wiki": f"<body><div class=vector-col>{MENU}</div><div id=bodyText class=mw-out>{H}<div class=mw-parser>{P}</div></div><div id=foot>Privacy policy and terms of use</div>",
    "news": f"<body><div class=gdpr-layer>{COOKIES}</div><div class=topbar>{MENU}</div><div class=c-story__body>{H}{P}</div><div class=c-foot><p>Copyright 2021 The Paper. All rights reserved.</p></div>",
    "table": f"<body><table><tr><td><a href=/>Home</a><br><a href=/a>About</a></td><td>{H}{P}</td></tr></table>",
    "paragraphs in divs": f"<body><div class=zone1><a href=/>Home</a></div><div class=zone2>{H}{DIVS}</div>",
    "blog with comments": f"<body><div class=mast><a href=/>My blog</a></div><div class=entry2>{H}{P}</div><div class=thread>{COMMENTS}</div>",
    "telling elements": f"<body><header><a href=/>Logo</a></header><nav>{MENU}</nav><main><article>{H}{P}</article></main><aside><p>Subscribe to our newsletter</p></aside>",
    "side columns": f"<body><div class=grid><div class=colL>{MENU}</div><div class=colM>{H}{P}</div><div class=colR><h4>Related</h4>{MENU}</div></div>",
    "misleading names": f"<body class='menu-open has-sidebar'><div class='wrap with-footer'><div class=x1>{MENU}</div><div class=banner-free>{H}{P}</div></div>",
    "sections": f"<body><section><a href=/>Home</a><a href=/b>Blog</a></section><section>{H}{P}</section><section><form><p>Sign up for our free newsletter</p></form></section>",
    "links in the text": f"<body><div class=k1>{MENU}</div><div class=k2>{H}{LINKED}</div><div class=k3><a href=/p>Previous</a><a href=/n>Next</a></div>",
    "pop-up first": f"<body><div><p>Subscribe to our free newsletter and get offers in your inbox.</p></div><div>{H}<div>{P}</div></div><div>{MENU}</div>",
    "magazine": f"<body><div id=hd><a href=/>The Paper</a></div><div class=lead>{H}<div class=bodycopy>{P}</div></div><div class=more><h4>Read more</h4><a href=/1>Flood warning lifted</a></div>",
    "notice last": f"<body><div class=pg>{H}{P}</div><div class=ck>{COOKIES}<button>Accept</button></div>",
}


ROW_OF_LINKS = pytest.mark.xfail(reason="a row of links right after the article counts as its last line", strict=False)


@pytest.mark.parametrize("layout", [pytest.param(name, marks=ROW_OF_LINKS) if name == "links in the text" else name for name in LAYOUTS])
def test_article_of_an_unknown_layout(layout):
    blocks = blocks_of(f"<html><head><title>{HEADING} - The Paper</title></head>{LAYOUTS[layout]}</html>")
    chances = trained_labeller().label([blocks])[0]
    assert [b.text for b, chance in zip(blocks, chances) if chance >= 0.5] == [HEADING, *PARAGRAPHS]


@pytest.mark.parametrize("part", ["<a ", '<a href="', "<!", "<div>x", "<script ", "<p>x", "<", "<script>x</script "])
def test_malformed_pages_take_seconds(part):
    began = time.monotonic()
    blocks_of(part * (1_000_000 // len(part)))
    assert time.monotonic() - began < 20


def test_markup_left_open():
    page = "<div class='a'>x<p id=b>don't <a href=x>y</a><p don't>z 'q'</div>tail <b"
    assert [(b.text, b.path) for b in blocks_of(page)] == [("x", ("div", ".a")), ("don't y", ("div", ".a", "p", ".b")), ("z 'q'", ("div", ".a", "p")), ("tail", ())]
