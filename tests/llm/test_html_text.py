"""Main text of made-up pages."""

from __future__ import annotations

import time

from ratecast.llm.html_text import best_path, extract_text, host_paths, text_at

SCHEMA = "page_id long, url string, html string, host string, paths string, text string"


def page(body: str) -> str:
    return f'<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>{body}</body></html>'


def test_blocks_of_the_main_text():
    html = page(
        '<nav><ul><li><a href="/a">menu</a></li></ul></nav><header>top</header><!-- <p>no</p> --><div class="cookie-notice">ok?</div>'
        "<article><h1>Head &amp; tail</h1><p>One  <b>two</b>\n three<br>four<p>Unclosed <i>five</i><ul><li>a<li>b</ul>"
        "<table><tr><td>c1</td><td>c2</table><form><p>field</p></form><style>p{}</style><p>1 &lt; 2 &eacute;&#33; a < b</p>"
        '<aside>side</aside><div class="comments"><div><p>reader</p></div></div><p title="a > b">last</p></article>'
        '<div class="ad 12">buy</div><footer>&copy; end</footer>'
    )
    expected = "Head & tail\nOne two three four\nUnclosed five\na\nb\nc1\nc2\n1 < 2 é! a < b\nlast"
    assert best_path(html) == "body/article"
    assert text_at(html, []) == text_at(html, ["body/article"]) == expected


def test_pages_without_a_template():
    assert text_at(None, []) == text_at("", []) == text_at("<p> </p>", []) == ""
    assert text_at("just text", []) == "just text"
    assert text_at("<p>a<p>b &am", ["body/main"]) == "a\nb &am"
    assert text_at("<div><p>cut off</p><p>he", []) == "cut off\nhe"
    long = "<p>word word</p>" * 50_000
    assert text_at(page(f"<main>{long}</main>"), []).count("\n") == 49_999


def test_deeply_nested_pages_take_seconds():
    begun = time.monotonic()
    story = "<p>long story</p>"
    for start in ("<div>", '<div class="sidebar">', "<form>", "<div><p>word</p>", "<b><div>", "<table><tr><td>"):
        assert "long story" in text_at(start * 100_000 + story, [])
        text_at(start * 50_000 + story + "</span></div></nav>" * 50_000, ["div/div", "body/main"])
    assert time.monotonic() - begun < 100


def test_elements_around_the_main_text_are_read():
    story = "<h1>Head</h1><p>" + "long story " * 20 + "</p>"
    expected = "Head\n" + " ".join(["long story"] * 20)
    side = '<div class="sidebar"><p>side</p></div><select><option>one</select>'
    for start, end in (
        ('<form id="page">', "</form>"),
        ('<div class="content has-sidebar">', "</div>"),
        ('<form><div class="content-sidebar-wrap">', "</div></form>"),
        ('<div class="post has-comments">', "</div>"),
    ):
        assert text_at(page(f"<nav>menu</nav>{start}{story}{side}{end}<footer>end</footer>"), []) == expected
    remarks = '<div class="comments"><p>' + "reader " * 90 + "</p></div>"
    assert text_at(page(f"<div>{story}</div>{remarks}"), []) == expected


def test_headline_and_intro_beside_the_text_are_read():
    text = "<p>" + "long story " * 40 + "</p>"
    html = page(f'<div class="post"><h1>Head</h1><p>intro</p><div class="text">{text}</div></div><div class="tips"><p>tips</p></div>')
    assert best_path(html) == "body/div.post/div.text"
    assert text_at(html, ["body/div.post/div.text"]) == "Head\nintro\n" + " ".join(["long story"] * 40)


def test_classes_with_slashes():
    html = page('<div class="md:w-1/2 p-4"><p>a much longer story</p></div><div class="w-1/4"><p>tips</p></div>')
    assert text_at(html, []) == text_at(html, [best_path(html)]) == "a much longer story"


def test_pages_of_a_host_agree_on_a_path(spark):
    story = "<div class='story-17'><p>{}</p></div><div class='tips'><p>{}</p></div>"
    pages = [(n, f"https://News.example.com:80/{n}", page(story.format(f"long story number {n} " * 9, "see also")), "x", "x", "x") for n in range(8)]
    # on this page the other container is longer, but the host's pages point to the story
    pages.append((8, "http://news.example.com/8", page(story.format("short", "see also " * 40)), "x", "x", "x"))
    pages += [(9, None, page("<main>alone</main>"), None, None, None), (10, "no url", None, None, None, None), (10, "no url", None, None, None, None)]
    got = [(r["row"]["page_id"], r["text"]) for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()]
    assert sorted(got)[8:] == [(8, "short"), (9, "alone"), (10, ""), (10, "")]
    assert dict(got)[3] == " ".join(["long story number 3"] * 9)
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_layout_of_a_host_counts(spark):
    layouts = [chr(ord("a") + n) * 3 for n in range(12)]
    body = "<div class='{}'><p>{}</p></div><div class='tips'><p>{}</p></div>"
    pages = [
        (n, "http://many.example.com/", page(body.format(name, f"long story number {n} " * 9, "see also")), None, None, None)
        for n, name in enumerate(layouts * 4)
    ]
    pages += [(100 + n, "http://many.example.com/", page(body.format(name, "short", "see also " * 40)), None, None, None) for n, name in enumerate(layouts[:3])]
    got = {r["row"]["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(pages, SCHEMA)).collect()}
    assert [got[100 + n] for n in range(3)] == ["short"] * 3
    paths = host_paths(spark.createDataFrame(pages, SCHEMA)).first()["paths"]
    assert sorted(paths) == sorted([*(f"body/div.{name}" for name in layouts), "body/div.tips"])
    assert host_paths(spark.createDataFrame(pages, SCHEMA), least_share=0.07).first()["paths"] == [f"body/div.{name}" for name in layouts]
