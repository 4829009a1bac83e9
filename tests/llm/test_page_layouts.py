"""Articles of hand-written layouts, none of them from the pages that the model learns from.

All pages are made up for the tests.
"""

import time

import pytest

from aerograph.llm.page_text import trained_model

SENTENCE = "The harbour office counted {} boats on the third morning of the storm, more than in any week before."
MENU = '<div class="navbar"><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Archive</a></li></ul></div>'
SIDE = '<div class="sidebar widget-area"><h3>Most read</h3><ul><li><a href="/d">Ten quiet towns</a></li><li><a href="/e">Rain</a></li></ul></div>'
FOOT = '<footer class="site-footer"><p>&copy; 2026 Harbour Herald</p></footer>'
LAYOUTS = {
    "tagged post": '<body>' + MENU + '<article class="post hentry tag-politics">{}</article>' + FOOT,
    "tagged post with a box": '<body><article class="post hentry tag-politics"><div>{}</div></article>' + FOOT,
    "article with adverts": '<body>' + MENU + '<article class="article with-ads">{}</article>' + FOOT,
    "body with a sidebar": '<body class="single has-sidebar">' + MENU + '<article>{}</article>' + SIDE + FOOT,
    "comments are open": '<body class="comments-open"><article class="entry comments-open">{}</article>' + FOOT,
    "social category": '<body>' + MENU + '<main class="main category-social"><div class="story">{}</div></main>' + FOOT,
    "no sidebar": '<body class="no-sidebar"><div id="content" class="no-sidebar">{}</div>' + FOOT,
    "advert between": '<body><article class="post"><div class="ad-slot"><p>Buy two lamps today.</p></div>{}</article>' + SIDE,
    "role main": '<body>' + MENU + '<div role="main"><div class="entry-content">{}</div></div>' + SIDE + FOOT,
    "plain": '<body><main>{}</main>' + FOOT,
    "reader comments": '<body><article class="post">{}</article><div id="comments"><article class="comment"><p>Well said!</p></article></div>',
}


@pytest.mark.parametrize("count", [4, 10, 20, 40])
@pytest.mark.parametrize("name", LAYOUTS)
def test_whole_article_at_every_length(name, count):
    lines = [SENTENCE.format(k) for k in range(count)]
    page = "<html>" + LAYOUTS[name].format("<h1>Storm at the harbour</h1>" + "".join(f"<p>{x}</p>" for x in lines)) + "</body></html>"
    assert trained_model().text(page).split("\n") == ["Storm at the harbour", *lines]


@pytest.mark.parametrize("page", ["<a " * 40_000, "<div>" * 20_000 + "</section>" * 20_000, "<p>" + "<a href='x'" * 10_000],
                         ids=["open tags", "stray ends", "open links"])
def test_broken_pages_take_little_time(page):
    trained_model()
    start = time.process_time()
    trained_model().text(page)
    assert time.process_time() - start < 5
