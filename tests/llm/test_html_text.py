"""Main text of web pages made up here."""

import random

import pytest
from cartlens.llm import html_text

PAGE = "page_id long, url string, html string"


def prose(seed, n=40):
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7))) for _ in range(n))


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, PAGE)).collect()}


def test_an_article_without_its_surroundings(spark):
    page = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><ul class=menu><li><a href=/>Home</a></ul>
    <div class="post"><h2>A &amp; B</h2><p>One<br>two <i>three</i><p>Four</p><div class="comments"><p>nice</div></div>
    <div class="cookie-notice">We use</div><form>q<input></form><script>var t="</p>"</script><footer>(c)</footer>"""
    found = texts(spark, [(1, "http://a.example/1", page), (2, "http://b.example/1", None), (3, None, "")])
    assert found == {1: "A & B\n\nOne two three\n\nFour", 2: "", 3: ""}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><nav><a href=/>Home</a></nav><article>%s</article><div class=sidebar>Other</div>",
    "<body><form action=/><div class=menu>Home</div><article>%s</article><footer>(c)</footer></form>",
    "<body><div class=breadcrumb>Home</div><article class='post category-social-media'>%s</article><div class=comments><p>" + "very nice " * 200 + "</div>",
    "<body><aside>Other</aside><div id=content>%s<div class='share social'>Tell friends</div></div>",
])
def test_names_do_not_exclude_most_of_a_page(spark, page):
    """Pages that share a host, and one alone."""
    inner = lambda k: f"<h1>Title {k}</h1><p class='alert'>{prose(k)}</p>"
    rows = [(k, "http://a.example/" if k else "http://b.example/", page % inner(k)) for k in range(5)]
    assert texts(spark, rows) == {k: f"Title {k}\n\n{prose(k)}" for k in range(5)}


def test_long_comments_do_not_replace_a_short_article(spark):
    page = "<div class=post><p>Short.</p><section class=comments><p>%s</p></section></div>" % prose(1, 400)
    assert texts(spark, [(1, None, page)]) == {1: "Short."}


def test_what_all_pages_share_is_the_templates(spark, monkeypatch):
    """Template text and article stand in equal elements, which only the host's wrapper tells apart."""
    same = prose(1)
    page = lambda k: f"<body><div>{same}</div><h2>Title {k}</h2><div>{prose(k)}</div>" + f"<div>{prose(-k)}</div>" * (k % 2)
    rows = [(k, "http://a.example/", page(k)) for k in range(2, 9)]
    wanted = {k: "\n\n".join([f"Title {k}", prose(k), prose(-k)][:2 + k % 2]) for k in range(2, 9)}
    assert texts(spark, rows) == wanted
    monkeypatch.setattr(html_text, "matched", lambda wrapper, stream: [-1] * len(stream))
    assert all(text.startswith(same) for text in texts(spark, rows).values())


def test_a_host_with_many_kinds_of_page_has_one_wrapper(spark, monkeypatch):
    monkeypatch.setattr(html_text, "GROUP_KINDS", 2)
    kinds = [["p"], ["p", "h2"], ["h2", "p"], ["h3", "p", "h2"], ["p", "h3"], ["h2", "h3"], ["h3"]]
    rows = [(k, "http://a.example/", "<div>Same on all pages</div>" + "".join(f"<{t}>{prose(10 * k + i)}</{t}>" for i, t in enumerate(order)))
            for k, order in enumerate(kinds)]
    streams = spark.createDataFrame([("a", "\n".join(order), 1) for order in kinds], "host string, stream string, pages long")
    assert html_text.wrappers(streams).count() == 1
    assert texts(spark, rows) == {k: "\n\n".join(prose(10 * k + i) for i in range(len(order))) for k, order in enumerate(kinds)}


def test_streams_fold_align_and_match():
    assert html_text.folded(list("abababcdddb")) == (["(a b)+", "c", "(d)+", "b"], [0] * 6 + [1, 2, 2, 2, 3])
    assert html_text.aligned(["a", "(b)+", "c"], ["a", "b", "d", "c"]) == ["a", "(b)+?", "b?", "d?", "c"]
    assert html_text.aligned(["a", "(b)+"], ["a", "b"]) == ["a", "(b)+"]
    assert html_text.matched(["a", "(b)+?", "d?", "c"], ["a", "b", "c", "x"]) == [0, 1, 3, -1]


def test_own_columns_repeated_rows_and_long_pages(spark):
    long = "".join(f"<p>{prose(k, 30)}</p><p>x</p>" for k in range(3000))
    rows = [(1, None, "<p>one</p>", "mine", "own", 7), (1, None, "<p>one</p>", "mine", "own", 7), (2, "u", long, None, "own", 8)]
    frame = spark.createDataFrame(rows, PAGE + ", text string, host string, code long")
    found = sorted(html_text.extract_text(frame, drop=("html",)).collect(), key=lambda r: r["page_id"])
    assert [(r["text"], r["host"], r["code"]) for r in found[:2]] == [("one", "own", 7)] * 2
    assert found[2]["text"] == "\n\n".join(x for k in range(3000) for x in (prose(k, 30), "x")) and found[2]["n_chars"] == len(found[2]["text"])
    assert html_text.extract_text(spark.createDataFrame([], PAGE)).count() == 0
