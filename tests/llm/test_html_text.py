"""Blocks read from made-up pages, and boilerplate told from unique text by what a host repeats."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from gridtrace.llm import html_text

MENU = '<nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad <p> --><div class="big ad">Buy</div>'


@pytest.mark.parametrize(("html", "text"), [
    (f'<html><head><title>T</title><script>var t="</p>";</script></head><body>{MENU}<article><h1>A &amp; b</h1><p><b>One  two.<br><p>Th<i>re</i>e\n4</p></article><footer>F</footer>', "A & b|One two.|Three 4"),
    ("<article><p>5 < 6 &lt; 7 &am</p>tail <b", "5 < 6 < 7 &am|tail"),
    ("<article><p>in</p><div class='comments'><p>no</p></div><aside>no</aside><form>no</form>yes</article>", "in|yes"),
    ("<header>no</header><article><header><h1>Title</h1></header>text<!-- open", "Title|text"),
    ("<main>x<article>y</article>z</main>", "x|y|z"),
    ("<article>a<style>p{}</style>b<br/>c<textarea>no</textarea></article><p>out", "ab c|out"),
    ("<form role='form'>log in<article>a longer text <form>no</form></article></form>", "a longer text"), ("<form><p>a page in a form</p></form><p>end</p>", "a page in a form|end"),
    ("<main><header><h1>Title</h1></header><article>text</article></main>", "Title|text"),
    ("<article>super<wbr>cali <img src=x>fragile <ruby>漢<rt>kan</rt></ruby></article>", "supercali fragile 漢kan"),
    ("<p>in</p><div class='cookie-notice'>no</div><div class='ad-banner x'>no</div><ul id='site_comments'>no</ul><div class='siteFooter'>no</div>end", "in|end"),
    ("<body class='right-sidebar'><div class='no-sidebar'>in</div><div class='shadow adapted'>too</div>", "in|too"),
    ("", ""), ("<", "<"), ("plain &eacute;", "plain é"),
])
def test_blocks(html, text):
    assert "|".join(block.text for block in html_text.blocks_of(html)) == text


def test_long_and_broken_pages_are_read_in_linear_time():
    for page in ("<" * 200_000, "<a b='" * 50_000, "<!--" * 50_000, "<p>" * 50_000 + "x", "</b>" * 50_000, "<div>" * 3_000 + "</b>" * 20_000):
        html_text.blocks_of(page)


def test_main_texts(spark):
    notice = "we use cookies on this site to make it work better for you"
    own = ["an essay on rivers and their many uses in trade", "notes about birds seen near the lake in spring this year", "how to bake bread at home with little time and no machine"]
    page = "<div>{}</div><p>{}</p><div>{} end</div>"
    rows = [
        (1, "http://h.org/1", page.format(notice, own[0], notice)), (2, "http://h.org/2", page.format(notice, own[1], notice)),
        (3, "http://h.org/3", page.format(notice, own[1], notice)), (4, "http://other.org/", f"<p>{notice}</p>"),
        (8, "http://h.org/8", page.format(notice, own[2], notice)),
        (5, "http://h.org/5", f"<p>menu</p><article><p>{notice}</p><p>short</p></article>"), (6, None, None), (7, "x", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS host")
    got = {r.page_id: r.text for r in html_text.main_texts(pages).collect()}
    # The word after the last repeated notice is the same on all pages too.
    assert got == {1: own[0], 2: own[1], 3: own[1], 8: own[2], 4: notice, 5: f"{notice}\nshort", 6: "", 7: ""}
    assert html_text.main_texts(pages.limit(0)).count() == 0


def essay(seed: int, words: int = 60) -> str:
    """Made-up prose."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randrange(3, 9))) for _ in range(words))


def texts_of(spark, pages: dict[str, str]) -> dict[str, str]:
    rows = spark.createDataFrame([(url, f"http://{url}", html) for url, html in pages.items()], "page_id string, url string, html string")
    return {r.page_id: r.text for r in html_text.main_texts(rows).collect()}


def test_near_copies_and_quotations_are_not_boilerplate(spark):
    notice, quoted = essay(1, 12), essay(2, 20)
    own = {
        # Two copies of one text with another date line, alone on their host and among other pages.
        "a.org/1": f"Monday 3 May 2021\n{essay(3)}", "a.org/2": f"Friday 7 June 2022\n{essay(3)}",
        "b.org/1": f"Monday 3 May 2021\n{essay(4)}", "b.org/2": f"Friday 7 June 2022\n{essay(4)}", "b.org/3": essay(5), "b.org/4": essay(12),
        # Two texts with the same quotation.
        "c.org/1": f"{essay(6)}\n{quoted}\n{essay(7)}", "c.org/2": f"{essay(8)}\n{quoted}\n{essay(9)}", "c.org/3": essay(10),
        # Short texts in a long template.
        **{f"d.org/{i}": essay(100 + i, 12) for i in range(12)},
    }
    template = {"a": "", "b": notice, "c": notice, "d": essay(11, 400)}
    pages = {url: f"<div>{template[url[0]]}</div>" + "".join(f"<p>{p}</p>" for p in text.split("\n")) for url, text in own.items()}
    assert texts_of(spark, pages) == own


def test_the_part_with_most_text_is_the_main_text(spark):
    story, teaser, menu = essay(1), "<article>Read this next</article>", essay(2, 100)
    pages = {
        "a.org/main": f"<main><p>{story}</p></main>{teaser}", "a.org/div": f"<div>{story}</div>{teaser}",
        "a.org/lead": f"<main><h1>Title</h1><p>Lead</p><article>{story}</article></main>",
        "a.org/form": f"<form><div>Top</div><article>{story}</article></form>", "b.org/form": f"<form><div>{story}</div></form>",
        # Long menus that the host repeats don't outweigh a short article.
        **{f"c.org/{i}": f"<div>{menu}</div><article>{essay(10 + i, 30)}</article>" for i in range(3)},
    }
    assert texts_of(spark, pages) == {
        "a.org/main": story, "a.org/div": story, "a.org/lead": f"Title\nLead\n{story}",
        "a.org/form": story, "b.org/form": story, **{f"c.org/{i}": essay(10 + i, 30) for i in range(3)},
    }


def test_a_short_article_isnt_outweighed_by_what_surrounds_it(spark):
    short = essay(1, 12)
    links = "".join(f"<li><a href='/{i}'><span>{essay(40 + i, 4)}</span></a></li>" for i in range(30))
    pages = {
        "a.org/comments": f"<article>{short}</article><div class='reader-comments'><p>{essay(2, 90)}</p></div>",
        "a.org/links": f"<ul>{links}</ul><article>{short}</article>",
        # The one element with the story, not the rest of the page with it.
        "a.org/story": f"<div>{essay(3, 9)}</div><div><h1>Title</h1><p>{essay(4)}</p></div><article>{short}</article>",
    }
    assert texts_of(spark, pages) == {"a.org/comments": short, "a.org/links": short, "a.org/story": f"Title\n{essay(4)}"}


def test_what_two_pages_share_stays(spark):
    ending = essay(1, 11)
    own = {f"a.org/{i}": f"{essay(10 + i)}\n{ending}" for i in range(2)}
    assert texts_of(spark, {url: "".join(f"<p>{p}</p>" for p in text.split("\n")) for url, text in own.items()}) == own


def test_unmarked_pages_equal_plain_search(spark):
    """Every run of eight words that three pages of a host share goes; pages are long, so that none is a copy of another."""
    draw, runs = random.Random(7), [essay(200 + i, draw_words).split() for i, draw_words in enumerate([8, 9, 15, 30, 7])]
    pages = {}
    for i in range(9):
        words = essay(300 + i, 400).split()
        for _ in range(3):
            at = draw.randrange(len(words))
            words[at:at] = draw.choice(runs)
        pages[f"{'ab'[i % 2]}.org/{i}"] = words
    on = {}
    for url, words in pages.items():
        for at in range(len(words) - 7):
            on.setdefault((url[0], *words[at : at + 8]), set()).add(url)
    expected = {}
    for url, words in pages.items():
        gone = {at + k for at in range(len(words) - 7) if len(on[url[0], *words[at : at + 8]]) >= 3 for k in range(8)}
        expected[url] = " ".join(w for i, w in enumerate(words) if i not in gone)
    assert any(len(expected[url].split()) < len(words) for url, words in pages.items())
    got = texts_of(spark, {url: f"<p>{' '.join(words[:200])}</p><div>{' '.join(words[200:])}</div>" for url, words in pages.items()})
    assert {url: text.replace("\n", " ") for url, text in got.items()} == expected


def test_pages_with_a_marked_article_tell_what_their_host_repeats(spark):
    notice = essay(1, 80)
    own = {f"a.org/{i}": essay(10 + i) for i in range(4)}
    pages = {url: f"<div>{notice}</div><article>{text}</article>" for url, text in own.items()}
    pages["a.org/0"] = f"<div><p>{notice}</p><p>{own['a.org/0']}</p></div>"
    assert texts_of(spark, pages) == own


def test_an_article_of_repeated_text_is_whole(spark):
    notice = essay(1, 80)
    pages = {f"a.org/{i}": f"<article>{notice}</article><p>{essay(10 + i, 20)}</p>" for i in range(12)}
    assert texts_of(spark, pages) == dict.fromkeys(pages, notice)


@pytest.mark.parametrize("at_once", [1, 40, 10**6])
def test_shared_runs_dont_depend_on_batches(monkeypatch, at_once):
    monkeypatch.setattr(html_text, "RUNS_AT_ONCE", at_once)
    draw, of_host = random.Random(3), html_text.PARTS_OF_HOST
    rows, seen, expected = [], {}, set()
    for host in (-2 * of_host, 0, 5 * of_host):
        for page in range(host, host + 9):
            runs = {bucket: draw.sample(range(-20, 20), draw.randrange(1, 6)) for bucket in (0, 3, 15)}
            number = sum(map(len, runs.values()))
            # Some pages have a copy.
            rows += [(host + bucket, page, own) for bucket, own in [*runs.items(), (html_text.BUCKETS, [number])]] * draw.choice([1, 2])
            expected.add((host, page, None, None, None, number))
            for bucket, own in runs.items():
                for run in own:
                    seen.setdefault((host, bucket << html_text.KEY_BITS | run % 2**32), set()).add(page)
    expected |= {(host, page, run, min(pages), len(pages), None) for (host, run), pages in seen.items() if len(pages) > 1 for page in pages}
    rows.sort(key=lambda row: row[0])
    table = pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int32())))], ["part", "page", "runs"])
    got = [tuple(row.values()) for batch in html_text._shared_runs(iter(table.to_batches(7))) for row in batch.to_pylist()]
    assert len(got) == len(set(got)) and set(got) == expected
