"""Test article extraction on synthetic HTML pages with a variety of layouts."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crustline.llm.html_extraction import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    extract_article_text,
)
from tests.llm.support import generate_text
from tests.support import assert_same_rows, create_df, physical_plan

FIRST, SECOND, THIRD, FOURTH, NOISE = (generate_text(seed, 40, 40) for seed in range(5))
ARTICLE_TEXT = "\n".join(["Title", FIRST, SECOND, THIRD, FOURTH])
UPPER = f"<p>{FIRST}</p><p>{SECOND}</p>"
LOWER = f"<p>{THIRD}</p><p>{FOURTH}</p>"
ARTICLE_HTML = f"<h1>Title</h1>{UPPER}{LOWER}"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(12))
    + "</ul>"
)
ARTICLE_COMMENTS_HTML = f"<article><p>{NOISE}</p><p>{NOISE}</p></article>" * 8
DIV_COMMENT_HTML = f"<div><b>Reader</b><p>{NOISE}</p></div>"
BANNER_HTML = f'<div><a href="/offer">{generate_text(7, 6)}</a></div>'
TEASER_HTML = (
    f'<article class="a"><h1>Elsewhere</h1><p>{generate_text(8, 12)}</p></article>'
)

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><script>x = "</p><p>no"</script><body>
        <header><h1>Site</h1>{NOISE}</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article>
        <aside>{NOISE * 9}</aside><footer>{NOISE}</footer>""",
    "unnamed blocks": f"""<div>{LINK_LIST_HTML}</div><div>{NOISE}</div>
        <div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINK_LIST_HTML}</div></div><div><p>{NOISE}</p></div>""",
    "long comments": f'<div class="post">{ARTICLE_HTML}</div><div id="userComments">{ARTICLE_COMMENTS_HTML}</div>',
    "clutter inside": f"""<article><header><h1>Title</h1></header>{UPPER}
        <div class="ad-slot">{NOISE}</div><form>{NOISE}<input></form><!-- {NOISE} -->
        <p hidden>{NOISE}</p><p style="display: none">{NOISE}</p><style>p {{}}</style>{LOWER}
        <div>{LINK_LIST_HTML}</div><footer>{NOISE}</footer>
        <div class="comments">{ARTICLE_COMMENTS_HTML}</div></article>""",
    "split body": f"""<div>{LINK_LIST_HTML}</div><div><h1>Title</h1><div class="t">{UPPER}</div>
        <div>{LINK_LIST_HTML}</div><div class="t">{LOWER}</div></div>""",
    "small part after an advert": f"""{LINK_LIST_HTML}<div><h1>Title</h1><div class="a">{UPPER}<p>{THIRD}
        </div><div class="ad">{NOISE}</div><div class="b"><p>{FOURTH}</div></div>""",
    "small part before a banner": f"""{LINK_LIST_HTML}<div><h1>Title</h1><div class="a"><p>{FIRST}</div>
        {BANNER_HTML}<div class="b"><p>{SECOND}</p>{LOWER}</div></div>""",
    "main split by an aside": f"""{LINK_LIST_HTML}<main><div class="a"><h1>Title</h1>{UPPER}<p>{THIRD}</div>
        <aside>{NOISE}</aside><div class="b"><p>{FOURTH}</div></main>""",
    "article in two elements": f"""<main><article><h1>Title</h1>{UPPER}</article>{BANNER_HTML}
        <article>{LOWER}</article></main>""",
    "other blocks after an advert": f"""<main><div class="a">{ARTICLE_HTML}</div>{BANNER_HTML}
        <div><h3>About us</h3><p>{NOISE}</div></main>{BANNER_HTML}<div><p>{NOISE}</div>""",
    "adverts inside": f"""<article><h1>Title</h1>{UPPER}{BANNER_HTML}
        <ins class="adsbygoogle">{NOISE}</ins>{LOWER}</article>""",
    "comments as inner articles": f"""<article>{ARTICLE_HTML}
        <section>{DIV_COMMENT_HTML.replace("div", "article") * 3}</section></article>""",
    "announced comments": f"{LINK_LIST_HTML}<div>{ARTICLE_HTML}<div><h3>3 <i>replies</i></h3>{DIV_COMMENT_HTML * 3}</div>",
    "one announced comment": f"<article>{ARTICLE_HTML}<div><h2>Comments</h2>{DIV_COMMENT_HTML}</div></article>",
    "comments without a headline": f"""{LINK_LIST_HTML}<div><h2>Title</h2><div>{UPPER}{LOWER}</div></div>
        <div><h3>Responses</h3>{DIV_COMMENT_HTML * 12}</div>""",
    "comment as item property": f'<article>{ARTICLE_HTML}<div itemprop="comment"><p>{NOISE}</div>',
    "article in a named wrapper": f"""<div class="story"><article><header><h2>Title</h2></header>
        <div>{UPPER}{LOWER}</div></article></div>""",
    "stray end tags": f"<article><h1>Title</h1>{FIRST}</p>{SECOND}</br>{THIRD}<p>{FOURTH}",
    "lead apart": f"""{LINK_LIST_HTML}<div class="a"><h1>Title</h1><p>{FIRST}</p></div>
        <div class="b"><div><p>{SECOND}</p>{LOWER}</div></div><div><p>{NOISE}</p></div>""",
    "sections": f"""<article><h1>Title</h1><section>{UPPER}</section>
        <section><div>{LOWER}</div></section></article>""",
    "wrapped in a form": f'<form><div class="has-sidebar"><div>{ARTICLE_HTML}</div>{LINK_LIST_HTML}</div></form>',
    "misleading class": f'<article class="comments-open">{ARTICLE_HTML}</article><aside>{ARTICLE_COMMENTS_HTML}',
    "table and breaks": f"""<table><tr><td>{LINK_LIST_HTML}<td><h1>Title</h1>
        {FIRST}<br><br>{SECOND}<br>{THIRD}<br/>{FOURTH}<tr><td><a href="/">Home</a></table>""",
    "unclosed tags": f"<div><H1>Title</h2><p><b>{FIRST}<p>{SECOND}</i><ul><li>{THIRD}<li>{FOURTH}",
    "no container": f"{LINK_LIST_HTML}{ARTICLE_HTML}",
    "cut off": ARTICLE_HTML + "<a " * 20_000,
    "unfinished comments": ARTICLE_HTML + "<!--x" * 100_000,
    "very deep": f"{'<div>' * 5000}{ARTICLE_HTML}",
    "only the lead in the article": f"""{LINK_LIST_HTML}<article><h1>Title</h1><p>{FIRST}</p></article>
        <div><p>{SECOND}</p>{LOWER}</div>""",
    "only the headline in a wrapped article": f"""{LINK_LIST_HTML}<div><article><h1>Title</h1></article>
        </div><div>{UPPER}{LOWER}</div>""",
    "block after the article": f"{LINK_LIST_HTML}<article><h1>Title</h1>{UPPER}</article><div>{LOWER}</div>",
    "block after the article and an advert": f"""{LINK_LIST_HTML}<main><article><h1>Title</h1>{UPPER}
        <p>{THIRD}</article><div class="ad">{NOISE}</div><div><p>{FOURTH}</div></main>""",
    "paragraphs after the article": f"{LINK_LIST_HTML}<article><h1>Title</h1>{UPPER}</article>{LOWER}",
    "lines after the article": f"""{LINK_LIST_HTML}<article><h1>Title</h1><p>{FIRST}</article>
        <div>{SECOND}<br>{THIRD}<br>{FOURTH}</div>""",
    "small block between the article and the rest": f"""{LINK_LIST_HTML}<article><h1>Title</h1><p>{FIRST}
        </article><div><p>{SECOND}</div><div>{LOWER}</div>""",
    "article around the middle": f"""{LINK_LIST_HTML}<div><h1>Title</h1><p>{FIRST}</p>
        <article><p>{SECOND}<p>{THIRD}</article><p>{FOURTH}</div>""",
    "teaser before the story": f"{LINK_LIST_HTML}{TEASER_HTML}<div>{ARTICLE_HTML}</div>",
    "teaser after the story": f"{LINK_LIST_HTML}<div>{ARTICLE_HTML}</div>{TEASER_HTML}",
    "teaser of the same class": f'{LINK_LIST_HTML}<article class="a">{ARTICLE_HTML}</article>{TEASER_HTML}',
    "thread after the article": f"""{LINK_LIST_HTML}<article>{ARTICLE_HTML}</article><div>{DIV_COMMENT_HTML * 12}</div>
        <div><p>{NOISE}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_handles_inline_markup_entities_and_whitespace():
    page = """<article><p> Fish &amp;\n\t<a href="/c">ch<b>ip</b>s</a>&#33; &lt;b&gt; &amp;lt;
        <p></p><p>Ok</p><p>Ok</p><pre><span class="comment"># é</span></pre></article>"""
    assert extract_article_text(page) == "Fish & chips! <b> &lt;\nOk\nOk\n# é"


def test_prefers_tiny_article_over_long_boilerplate():
    page = f"<div>{NOISE}</div><article><h1>Hi</h1><p>Yes.</article><footer>{NOISE}</footer>"
    assert extract_article_text(page) == "Hi\nYes."


def test_prefers_short_article_over_unlabelled_comments_and_notices():
    comments_html = f"<div><b>Reader</b> 3 May<p>{NOISE}</p></div>" * 9
    article_html = (
        f"<div><header><h1>Title</h1></header><div><p>{FIRST}</p></div></div>"
    )
    page = f"<div>{NOISE}</div>{LINK_LIST_HTML}{article_html}<div><h3>9 views</h3>{comments_html}</div><div>{NOISE}</div>"
    assert extract_article_text(page) == f"Title\n{FIRST}"


def test_keeps_low_density_final_sentence_after_ad():
    body_html = f'<div class="a">{UPPER}</div><div class="ad">{NOISE}</div><div><p>The end.</div>'
    assert (
        extract_article_text(f"<div><h1>Title</h1>{body_html}</div>")
        == f"Title\n{FIRST}\n{SECOND}\nThe end."
    )


def test_long_article_keeps_low_density_blocks_and_short_continuation():
    lines = [generate_text(seed, 40, 40) for seed in range(10, 60)]
    page = f"""<article><h1>Title</h1>Loose<div><p>{"<p>".join(lines)}</div><div><p>Thin.</div>
        </article><div>{LOWER}</div><footer></footer><div><p>{NOISE}</div>"""
    assert extract_article_text(page) == "\n".join(
        ["Title", "Loose", *lines, "Thin.", THIRD, FOURTH]
    )


def test_keeps_labelled_steps_and_linked_list_items():
    steps_html = (
        f"<div><b>Step 1</b><p>{SECOND}</div><div><b>Step 2</b><p>{THIRD}</div>"
    )
    page = f"""<article><h1>Title</h1><ul><li>{FIRST}<li><a href="/f">Flour</a></ul>
        <div><h2>Immune responses</h2>{steps_html}</div></article>"""
    blocks = [
        "Title",
        FIRST,
        "Flour",
        "Immune responses",
        "Step 1",
        SECOND,
        "Step 2",
        THIRD,
    ]
    assert extract_article_text(page) == "\n".join(blocks)


def test_composite_density_matches_formula():
    node_stats = SubtreeStats(chars=100, link_chars=20, tags=4, link_tags=2)
    body_stats = SubtreeStats(1000, 300)
    log_base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(node_stats, body_stats) == pytest.approx(
        25 * math.log(5 * 2, log_base)
    )
    assert composite_density(SubtreeStats(100, 100, 4, 4), body_stats) == 0


HTML_FRAGMENTS = '<p> </p> <a> </a> <div <li> </ul> <![x <!-- --> <? &# &#x110000; <nav> <h1> > " text'


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_arbitrary_markup_yields_trimmed_blocks(page):
    assert all(
        block and block == block.strip()
        for block in extract_article_text(page).splitlines()
    )


def test_preserves_rows_for_edge_case_pages(spark):
    long_text = generate_text(9, 100_000)
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINK_LIST_HTML}</nav><footer>{NOISE}</footer>": "",
        LINK_LIST_HTML: "",
        "Just text": "Just text",
        "<p>" + long_text.replace("\n", "<p>"): long_text,
        "<div>Tie</div><nav></nav><div>Too</div>": "Tie\nToo",
        f"<p>&#{'9' * 5000};": "�",
    }
    rows = [(None, html, "stale") for html in expected_by_html] * 2
    pages_df = create_df(spark, "page_id bigint, html string, text string", rows)
    extracted_df = extract_main_text(pages_df)
    assert_same_rows(
        extracted_df, [(None, html, expected_by_html[html]) for _, html, _ in rows]
    )
    assert "Exchange" not in physical_plan(extracted_df)
    assert extract_main_text(pages_df.limit(0)).collect() == []
