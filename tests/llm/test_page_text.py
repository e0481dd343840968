"""Parts of an article that say little by themselves stay with it; what only looks like them does not come in."""

from rfmlens.llm.page_text import main_text, with_main_text

PROSE = [
    "The harbour was rebuilt after the storm, and the new wall has held for forty years, says the town's engineer.",
    "Ships from the north unload here in spring; their crews stay for a week, mend the sails, and leave with salt.",
    "In winter the quay is empty, but for the pilots, who wait for calm water before they take the mail across.",
]
BODY = "".join(f"<p>{p}</p>" for p in PROSE)
MENU = '<nav><ul><li><a href="/">Home</a></li></ul></nav>'
FOOT = "<footer>All rights reserved, since 1990.</footer>"


def lines(html):
    return main_text(f"<html><body>{html}</body></html>").split("\n")


def test_list_of_linked_sources_in_the_article_stays():
    sources = '<h2>Sources</h2><ul><li><a href="/a">Town archive</a></li><li><a href="/b">Port register</a></li></ul>'
    assert lines(f"{MENU}<article><h1>Harbour</h1>{BODY}{sources}</article>{FOOT}") == ["Harbour", *PROSE, "Sources", "Town archive", "Port register"]
    teasers = '<div class="related"><h2>More</h2><ul><li><a href="/c">Ten best ports</a></li></ul></div>'
    assert lines(f"{MENU}<article><h1>Harbour</h1>{BODY}{teasers}</article>{FOOT}") == ["Harbour", *PROSE]


def test_short_heading_without_an_article_element_stays():
    assert lines(f'{MENU}<div class="text"><h1>Port</h1>{BODY}<h2>Sea</h2>{BODY}</div>{FOOT}') == ["Port", *PROSE, "Sea", *PROSE]
    assert lines(f'{MENU}<div><h3>Menu</h3><ul><li><a href="/">Home</a></li></ul></div><div class="text">{BODY}</div>{FOOT}') == PROSE


def test_headline_in_a_header_belongs_to_the_text_below_it():
    assert lines(f'<header>Harbour News</header>{MENU}<div class="text"><header><h1>Storm wall holds</h1></header>{BODY}</div>{FOOT}') == ["Storm wall holds", *PROSE]
    assert lines(f"<header><h1>Harbour News</h1></header>{BODY}{FOOT}") == PROSE


def test_section_on_related_work_is_no_list_of_teasers():
    assert lines(f'<article><h1>Walls</h1>{BODY}<section class="related-work"><h2>Related work</h2>{BODY}</section></article>') == ["Walls", *PROSE, "Related work", *PROSE]


def test_long_attributes():
    data = "x > y, " * 3000
    assert lines(f'<nav data-a="{data}"><a href="/">Home</a></nav><script data-a="{data}">var a = 1;</script><div data-a=\'{data}\'>{BODY}</div>') == PROSE


def test_empty_table_null_page_and_clashing_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, f"<article>{BODY}</article>", "old")], "page_id long, html string, text string")
    assert [r["text"] for r in with_main_text(pages).orderBy("page_id").collect()] == ["", "", "\n".join(PROSE)]
    assert with_main_text(pages.limit(0)).collect() == []
