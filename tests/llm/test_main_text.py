import html
import re
from collections import Counter
from math import e, log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callyield.llm import queries
from callyield.llm.main_text import (
    SubtreeStats,
    composite_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpora import collect_row_counts, with_conflicting_columns

# These pages are synthetic test data.
FIRST_PARAGRAPH = "The harbour froze early this winter, and the ferries stayed at the quay for a whole week."
SECOND_PARAGRAPH = "Nobody on the island could remember a colder one, though the oldest of them tried hard."
READER_COMMENT = (
    "I have lived here all my life and I disagree with every word of this story. " * 6
)
PARAGRAPHS_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_HTML = f"<h1>Ice</h1>{PARAGRAPHS_HTML}"
EXPECTED_TEXT = f"Ice\n\n{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}"
LINKS_HTML = "<ul>" + "<li><a href=/next>Another story to read</a>" * 6 + "</ul>"
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> <h1> <li> <td> <nav> <![ <!-- < & &#0; x".split()
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{READER_COMMENT}</aside></main><footer>{READER_COMMENT}</footer>",
    "named": f"<div id=topMenu>{LINKS_HTML}</div><div class='cookie-notice'>{READER_COMMENT}</div><div>{ARTICLE_HTML}"
    f"</div><div class=comments><article><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></article></div>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}</div></div>"
    "<div>All rights reserved. <a href=/>Imprint</a></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "wrapped": f"<form><div class='has-sidebar'>{LINKS_HTML}<div>{ARTICLE_HTML}</div></div></form>",
    "cluttered": f"<article><header><h1>Ice</h1></header><div class=ad>Buy</div><div>{PARAGRAPHS_HTML}</div>"
    f"<div>{LINKS_HTML}</div><form><label>Your name</label><input></form><p hidden>No</p></article>",
    "title_apart": f"<div>{LINKS_HTML}</div><div><h1>Ice</h1><div>{PARAGRAPHS_HTML}</div></div><div>Imprint</div>",
    "split": f"<div>{LINKS_HTML}</div><div><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p></div><div>{LINKS_HTML}</div>"
    f"<div><p>{SECOND_PARAGRAPH}</p></div>",
    "bare": f"<title>Site</title><script>p='</p>'</script><style>p{{}}</style><!-- x -->{ARTICLE_HTML}",
    "outweighed": f"<article>{ARTICLE_HTML}</article><div><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>",
    "misleading": f"<div class='post tag-cookies'><h2 id=related>Ice</h2>{PARAGRAPHS_HTML}</div>",
    "swallowed": f"<nav>{LINKS_HTML}<article>{ARTICLE_HTML}</article>",
    "unclosed": f"<nav>{LINKS_HTML}</nav><article><h1>Ice</h2><p><b>{FIRST_PARAGRAPH}<br><p>Yes.<p>{SECOND_PARAGRAPH}",
    "deep": "<div>" * 20_000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_preserves_inline_text_and_normalizes_whitespace():
    page = "<p> caf&eacute; &amp;\n\t<i>b</i>ar&#33;<br>Next <a>link</a>, &lt;p&gt; </p><p></p>"
    assert main_text(f"<article>{page}<ul><li>one<li>two</ul>tail</article>") == (
        "café & bar! Next link, <p>\n\none\n\ntwo\n\ntail"
    )


def test_composite_density_matches_manual_calculation():
    node = SubtreeStats(120, 20, 4, 1)
    body = SubtreeStats(400, 100)
    base = log(120 / 100 * 20 + 100 / 400 * 120 + e)
    assert composite_density(node, body) == pytest.approx(
        30 * log(120 / 20 * 4 / 1, base)
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_blocks(fragments):
    blocks = main_text("".join(fragments)).split("\n\n")
    assert all(block == " ".join(block.split()) for block in blocks)


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id bigint, url string, html string, text string"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS_HTML}</nav>", ""),
        (None, "plain", "plain"),
    ]
    cases += [(5, ARTICLE_HTML, EXPECTED_TEXT)] * 2 + [
        (6, ARTICLE_HTML * 5_000, "\n\n".join([EXPECTED_TEXT] * 5_000))
    ]
    rows = [(page_id, None, page, "old") for page_id, page, _ in cases]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, schema))
    expected = Counter((page_id, text) for page_id, _, text in cases)
    assert (
        collect_row_counts(extract_main_text(pages_df), "page_id", "text") == expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_exact_article_text_from_generated_pages(spark, sample_dir):
    expected = Counter()
    for page in queries.table(spark, sample_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        expected[page.page_id, page.url, text, len(text)] += 1
    assert collect_row_counts(queries.page_articles(spark, sample_dir)) == expected
