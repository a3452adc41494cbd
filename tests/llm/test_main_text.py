"""Tests for main text extraction, using synthetic pages modeled on real site layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.__main__ import main
from cartlens.llm.html_blocks import parse_page
from cartlens.llm.main_text import extract_main_text, main_text
from tests.llm.corpus import get_executed_plan, prose, sample
from tests.support import assert_rows_equal, data_dir, table

TITLE = "A headline of some length"
LINES = [" ".join(prose(seed, 45).split()) for seed in range(12)]
ARTICLE = [TITLE, *LINES[:3]]
BODY = "".join(f"<p>{line}</p>" for line in LINES[:3])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}, and more.</a>' for n in range(9))
    + "</ul>"
)


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>{TITLE} | Site</title></head><body>{body}</body></html>"


def render_lines(template: str, lines: list[str]) -> str:
    return "".join(map(template.format, lines))


LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>{TITLE}</h1>
        <p>By someone.</p></header>{BODY}<footer>Filed under things.</footer></article>
        <section id="comments">{render_lines("<article><p>{}</p></article>", LINES[3:])}</section></main>
        <aside><p>{LINES[4]}</p></aside><form><p>Sign up, now!</p><button>Go</button></form>""",
    "named boxes": f"""<div class="cookie-notice"><p>{LINES[5]}</p></div><div class="page has-sidebar">
        <div class="content"><div class="post-header"><h1>{TITLE}</h1></div>{BODY}
        <div class="adBox">Buy this, today.</div></div>
        <div id="sidebar2">{render_lines("<p>{}</p>", LINES[3:])}</div></div>""",
    "nameless boxes": f"""<div class="xa">{MENU}</div><div class="xb"><div class="xc"><h1>{TITLE}</h1>
        <div class="xd">{BODY}</div></div><div class="xe"><p>{LINES[3]}</p></div>
        <div class="xf">{render_lines('<div class="xg"><b>Reader</b><p>{}</p></div>', LINES[4:])}</div></div>
        <div class="xh">All rights reserved.</div>""",
    "tables": f"""<table><tr><td class=l>{MENU}<td class=m><h2>{TITLE}</h2>{"<br><br>".join(LINES[:3])}
        <td class=r>Offers, offers.<tr><td>Imprint</table>""",
    "wrapped paragraphs": f"<div><h1>{TITLE}</h1>{render_lines('<div class=b><p>{}</div>', LINES[:3])}</div>{MENU}",
    "one form": f'<form id="page"><div class="content-sidebar-wrap"><h1>{TITLE}</h1>{BODY}</div>{MENU}</form>',
    "wrapped words": f"""<header class=top>{MENU}</header><article><header><h1><span class=t>{TITLE}</span></h1>
        </header>{render_lines("<p><span class=s>{}</span></p>", LINES[:3])}</article>""",
    "bare": f"{MENU}<H1>{TITLE}</H1>{render_lines('<P><B>{}', LINES[:3])}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(page(LAYOUTS[layout])).split("\n") == ARTICLE


def test_keeps_short_blocks_inside_article():
    middle = """<h2>Why</h2><ul><li>One<li>Two</ul><blockquote><p>So</blockquote><div><div>Aside</div></div>
        <table><tr><th>K<td>V</table><pre>a\n  b</pre><p><a href=x>A link</a></p><div class="ad">Buy.</div>"""
    actual = main_text(
        page(
            f"<div>{MENU}</div><div class=c><p>{LINES[0]}{middle}{MENU}<p>{LINES[1]}</div>"
        )
    )
    assert actual.split("\n") == [
        LINES[0],
        "Why",
        "One",
        "Two",
        "So",
        "Aside",
        "K",
        "V",
        "a b",
        "A link",
        LINES[1],
    ]


@pytest.mark.parametrize(
    ("middle", "kept"),
    [
        ('<h2 id="side-effects">Side effects</h2>', ["Side effects"]),
        (
            '<section id="social-costs"><h2>Social costs</h2><p>High.</section>',
            ["Social costs", "High."],
        ),
        (
            '<table><tr class="header"><th>Year<tr class="odd"><td>1984</table>',
            ["Year", "1984"],
        ),
        (
            '<pre><span class="comment"># Count up.</span> <span class="name">n</span></pre>',
            ["# Count up. n"],
        ),
        (
            "<p>Due <relative-time>today</relative-time>, at noon.</p>",
            ["Due today, at noon."],
        ),
        (
            '<h3 id="comments">Comments</h3><ol class="commentlist"><li><p>First, again!</ol>',
            [],
        ),
        (
            '<section id="reader-comments"><h2>Reader comments</h2><p>First, again!</section>',
            [],
        ),
        ('<div id="social-links"><h2>Follow us</h2><p>We are everywhere.</div>', []),
        ("<cookie-banner><p>We store things, sorry.</p></cookie-banner>", []),
        (
            '<ins class="ad-slot">Buy this, today.</ins><span class="share">Tell a friend.</span>',
            [],
        ),
    ],
)
def test_name_heuristics_remove_only_boilerplate_inside_article(middle, kept):
    actual = main_text(
        page(f"<article><p>{LINES[0]}</p>{middle}<p>{LINES[1]}</p></article>")
    )
    assert actual.split("\n") == [LINES[0], *kept, LINES[1]]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a<b>b</b> <i>c</i>\n\td&nbsp;e</p>f", ["ab c d e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; &am 1 < 2",
            ["<p> &amp; ééé &am 1 < 2"],
        ),
        (
            '<script>var t="</p><p>x";</SCRIPT >a<style>p{}</style><!-- <p>x --><!-->b',
            ["ab"],
        ),
        ("<p title='x>y' data-a=\"<p>\">a<img alt=it's>b</p>", ["ab"]),
        (
            '<p hidden>x</p><p>a<span style="display: none">x</span><svg><path/>x</svg><select><option>x',
            ["a"],
        ),
        ("</div>a<p>b<div>c</p>d</div>e<a href=", ["a", "b", "cd", "e"]),
        (f"a&#{'9' * 5000};b<!-- open", ["a�b"]),
    ],
    ids=[
        "spaces",
        "references",
        "code",
        "attributes",
        "hidden",
        "unbalanced",
        "endless",
    ],
)
def test_markup_is_removed(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize("wrapper", ['span style="color: gray"', "rich-text"])
def test_inline_wrappers_do_not_affect_article_selection(wrapper):
    tag = wrapper.split()[0]
    article_html = "".join(f"<p><{wrapper}>{line}</{tag}></p>" for line in LINES[:8])
    other_html = "".join(f"<p>{line}</p>" for line in LINES[8:])
    source = f'<div class="a">{article_html}</div><div class="b"><div>{other_html}</div></div>'
    assert main_text(source).splitlines() == LINES[:8]


@pytest.mark.parametrize(("around", "tag"), [("div", "p"), ("ul", "li"), ("dl", "dd")])
def test_unclosed_inline_ad_ends_at_block_boundary(around, tag):
    blocks = [LINES[0], '<span class="ad">Buy now', *LINES[1:3]]
    source = f"<{around}>{''.join(f'<{tag}>{block}' for block in blocks)}</{around}>"
    assert main_text(source).splitlines() == LINES[:3]


def test_line_break_in_inline_element_preserves_preceding_text():
    source = f'<p>{LINES[0]} <span class="comment">sic<br></span>{LINES[1]}</p>'
    assert main_text(source).splitlines() == [f"{LINES[0]} sic", LINES[1]]


def test_misnested_formatting_tags_do_not_close_blocks():
    ad_html = '<div class="adslot">Buy</b> more, now.</div>'
    assert main_text(f"<b><article>{ad_html}{BODY}</article>").splitlines() == LINES[:3]
    assert (
        main_text(
            f"<div><font><nav>Menu</font> and, more.</nav>{BODY}</div>"
        ).splitlines()
        == LINES[:3]
    )
    assert main_text(f"<p><b hidden><b>x</b>y</b>{LINES[0]}</p>") == LINES[0]


@pytest.mark.parametrize(
    "script",
    ["<script src=/a/b/>var a = 'x, y.';</script>", '<script src="a"/>', "<script />"],
)
def test_script_self_closes_only_on_slash_outside_attribute_value(script):
    assert main_text(f"<div>{script}{BODY}</div>").splitlines() == LINES[:3]


@pytest.mark.parametrize(
    "mark", ['role="main"', 'role="article"', 'itemprop="articleBody"']
)
def test_article_attribute_takes_precedence_over_longer_text(mark):
    other_html = "".join(f"<p>{line}</p>" for line in LINES[3:])
    assert (
        main_text(
            f"<div {mark}>{BODY}</div><div><div>{other_html}</div></div>"
        ).splitlines()
        == LINES[:3]
    )


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a\thref> </a> <h1> <li> <td> <tr> <article> <nav> <title> <!-- < > x. y "
    "<span\tid=a> </span> <x-ad> </x-ad> &nbsp; \n"
).split(" ")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_output_is_subsequence_of_parsed_blocks(source):
    blocks = (block.text for block in parse_page(source).blocks)
    assert all(line in blocks for line in main_text(source).splitlines())


@pytest.mark.parametrize(
    "part",
    ["<div>x.", "<b><p>x.", '<a href="', "<", "<!--", "</i>x", "<h1>x</h1>", "<a-b>x"],
)
def test_pathological_input_runs_in_linear_time(part):
    start_time = time.process_time()
    main_text(part * 30_000)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = page(f"<nav>{MENU}</nav><article>{BODY * 2_000}</article>")
    rows = [
        (None, BODY),
        (1, None),
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav><footer>Bye."),
        (4, long_page),
    ]
    pages_df = table(
        spark, "page_id long, html string, text int", *((*row, 0) for row in rows)
    )
    extracted_df = extract_main_text(pages_df).drop("html")
    assert "Exchange" not in get_executed_plan(extracted_df)
    article = "\n".join(LINES[:3])
    assert_rows_equal(
        extracted_df,
        [
            (None, article),
            (1, ""),
            (1, ""),
            (2, ""),
            (3, ""),
            (4, "\n".join([article] * 2_000)),
        ],
    )
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_sample_output_matches_article_elements(spark, tmp_path):
    expected = []
    for row in sample("pages", "sf0.01"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    main(["page_texts", data_dir("sf0.01"), str(tmp_path / "texts")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "texts")), expected)
