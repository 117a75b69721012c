"""Main text of single pages, made up to hold one layout each."""

from __future__ import annotations

from feedpulse.llm.page_text import read_page

LONG = "A sentence of the article. " * 20
BODY = f"<p>{LONG}</p>"


def lines(html: str) -> list[str]:
    return read_page(html).text_at([]).replace(LONG.strip(), "BODY").split("\n")


def test_head_without_end_tag():
    assert lines(f"<html><head><title>x</title><body>{BODY}</body>") == ["BODY"]
    assert lines(f"<head><meta charset=utf-8><title>x</title>{BODY}") == ["BODY"]


def test_slogan_and_legal_line_around_the_text_stay_out():
    assert lines(f"<body><div>Our slogan</div><div class=text>{BODY}</div><div>(c) 2020</div></body>") == ["BODY"]


def test_title_and_lead_before_the_text_stay_in():
    page = f"<div class=page><h1>Title</h1><p>Lead</p><div class=text>{BODY}</div></div>"
    assert lines(f"<body>{page}<div>(c) 2020</div></body>") == ["Title", "Lead", "BODY"]
    assert lines(f"<body><article>{page}</article><div>(c) 2020</div></body>") == ["Title", "Lead", "BODY"]


def test_captions_and_named_headings_stay_in():
    html = f"<article><h2 class=section-header>Part</h2><figure><img><figcaption>Caption</figcaption></figure>{BODY}</article>"
    assert lines(html) == ["Part", "Caption", "BODY"]


def test_unclosed_cells_do_not_nest():
    page = read_page("<table>" + "<tr><td>a<td>b" * 2000 + "</table>")
    assert max(path.count("/") for path in page.paths) == 1
