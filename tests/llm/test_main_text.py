"""Main texts of small pages made up for the tests."""

import re

import pytest

from roomsense.llm.main_text import extract_main_text, main_text, main_text_job

PROSE = "A long paragraph, with commas, marks; and enough words to be running text."
ARTICLE = f"<h1>Title</h1><p>{PROSE}<p>Second &amp; last,\n\t with <b>bold</b>&nbsp;words.<ul><li>one<li>two</ul>"
EXPECTED = f"Title\n{PROSE}\nSecond & last, with bold words.\none\ntwo"
COMMENT = "<p>I liked this article, really, very much so; thanks to all, and more of it, please.</p>"


@pytest.mark.parametrize("element", ["article", "main", 'div class="post-body has-sidebar"', "section"])
def test_boilerplate_goes(element):
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style></head><body class="with-comments">
    <header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>hidden</p> -->
    <div id="cookieNotice">{COMMENT}</div><div class="ad">Buy now, cheap.</div><{element}>{ARTICLE}
    <script>var t = "</p>";</script><form><p>{COMMENT}</p></form><div class="comments">{COMMENT}</div>
    </{element.split()[0]}><aside>{COMMENT}</aside><footer>&copy; Someone</footer></body></html>"""
    assert main_text(page) == EXPECTED


def test_menu_without_marks_goes():
    menu = "<div><span><a href=x>Home</a></span></div>" * 9
    page = f"<div class=a><div>{menu}</div></div><div class=b><section><p>{PROSE}</p><p>{PROSE}</p></section></div>"
    assert main_text(page) == f"{PROSE}\n{PROSE}"


def test_odd_pages():
    cases = {None: "", "": "", "hello": "hello", "<p>a": "a", "<script>x": "", "a < b": "a < b", "<p>a<br>b</p><sc": "a b"}
    assert {page: main_text(page) for page in cases} == cases
    assert main_text("<article>" + f"<p>{PROSE}</p>" * 5000) == "\n".join([PROSE] * 5000)
    assert main_text("<div>" * 3000 + PROSE) == PROSE


def test_table_of_pages(spark, data_root):
    rows = [(1, "u", f"<p>{PROSE}", "x"), (1, "u", f"<p>{PROSE}", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(extract_main_text(pages).collect(), key=str) == sorted([(1, "u", PROSE), (1, "u", PROSE), (None, None, "")], key=str)
    assert extract_main_text(pages.where("false")).count() == 0
    found = {r.page_id: r for r in main_text_job(spark, f"{data_root}/odd").collect()}
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        inner = re.search("<article>(.*)</article>", page.html or "", re.S)
        kept = re.sub(r"<.*?>|&\w+;|\W", "", inner[1]) if inner else ""
        assert re.sub(r"\W", "", found[page.page_id].text) == kept and found[page.page_id].n_chars == len(found[page.page_id].text)
