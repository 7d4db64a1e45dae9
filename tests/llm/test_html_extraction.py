"""HTML extraction returns the full article text and removes boilerplate."""

import html
import re

import pytest

from tagmill.llm import queries
from tagmill.llm.corpus import PAGES
from tagmill.llm.html_extraction import extract_main_text, main_text
from tests.builders import create_df, read_rows
from tests.compare import assert_same_rows

FIRST_PARAGRAPH = "The river rose overnight, and by dawn, the lower town, its mill and bridge were cut off."
SECOND_PARAGRAPH = "Boats came from the north, the east and the sea. Nobody was hurt, the mayor said, twice."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Home, news, sport and more</a></li>" * 8 + "</ul>"
)
COMMENTS_HTML = (
    "<p>I was there, and, honestly, it was worse than this says. Much, much worse!</p>"
    * 9
)

CASES = {
    "declared_furniture": (
        f"<header>Daily</header><nav>{NAV_LINKS_HTML}</nav><div id=cookie-notice>{COMMENTS_HTML}</div>"
        f"<main><h1>Flood</h1>{BODY_HTML}<form>Sign up.</form>"
        "<div class='inlineAd'>Buy, now!</div></main>"
        f"<aside>{COMMENTS_HTML}</aside><section id=comments>{COMMENTS_HTML}</section><footer>Legal.</footer>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "ratios_alone": (
        f"<div class=a><div class=b>{NAV_LINKS_HTML}</div><div class=c>We store data. Agree?</div>"
        f"<div class=d><h2>Flood</h2><div class=e>{BODY_HTML}<ul><li>Mill<li>Bridge</ul></div></div>"
        "<div class=f><p>Made here, 2024.</p></div></div>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH, "Mill", "Bridge"],
    ),
    "flat_page": (
        f"<div>Log in</div>{BODY_HTML}{NAV_LINKS_HTML}<div>Rights reserved.</div>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "header_of_an_article": (
        f"<article><header><h1>Flood</h1><p>By us</p></header>{BODY_HTML}"
        "<footer>Tags</footer></article>",
        ["Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "short_article": (
        f"<div>{FIRST_PARAGRAPH}</div><article><p>Yes, it did. It rose, and fell.</article>",
        ["Yes, it did. It rose, and fell."],
    ),
    "article_in_unequal_parts": (
        f"<div class=story><div class=a>In brief</div><div class=b>{BODY_HTML}</div></div><p>Top",
        ["In brief", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "boxes_beside_the_article": (
        f"<main><article>{BODY_HTML}<article>Thanks!</article></article><div>Weather</div></main>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "state_classes": (
        f"<div class='page has-sidebar'>{BODY_HTML}</div>",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "references_and_space": (
        "<p> a&amp;b &lt;i&gt;&#233;&#x20AC;\n\t&amp;amp; x<b>y</b>z<br>1 < 2&nbsp;</p>",
        ["a&b <i>é€ &amp; xyz 1 < 2"],
    ),
    "scripts_and_hidden_text": (
        '<title>T</title><script>a="</p>"</script><STYLE>p{}</STYLE><!-- <p>no</p> --><![x[ y ]]>'
        '<p title="a>b">shown<span hidden>no</span><svg/> too</p><p style="display: none">no</p>',
        ["shown too"],
    ),
    "unclosed_tags": (
        f"<div><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></div><p cla",
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "deep_nesting": (
        "<div><span>" * 20_000 + BODY_HTML + "</i>" * 20_000,
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "stray_end_tags": (
        "<b><div>" + "<i>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000,
        [FIRST_PARAGRAPH],
    ),
    "endless_reference": ("<p>a&#" + "1" * 5000 + ";b</p>", ["a�b"]),
    "plain_text": ("no markup at all", ["no markup at all"]),
    "no_content": (
        f"<nav>{NAV_LINKS_HTML}</nav><article></article><footer>{FIRST_PARAGRAPH}</footer>",
        [],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(name):
    source, blocks = CASES[name]
    assert main_text(source) == "\n\n".join(blocks)


def test_handles_edge_case_rows(spark):
    long_text = "\n\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<p>🙂é", "🙂é"),
        *[(3, BODY_HTML * 10_000, long_text)] * 2,
    ]
    schema = "page_id bigint, html string, text int, n_chars string"
    pages_df = create_df(
        spark, schema, [(i, source, 7, "theirs") for i, source, _ in cases]
    )
    result = extract_main_text(pages_df).drop("html")
    assert_same_rows(result, [(i, text, len(text)) for i, _, text in cases])


def test_handles_empty_input(spark):
    assert extract_main_text(create_df(spark, PAGES.schema, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, PAGES):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
