"""All pages here are made up for the tests."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hoopcast.llm import dom, jobs
from hoopcast.llm.html_text import TextDensities, extract_main_text, html_to_main_text
from hoopcast.sources.tables import create_local_dataframe
from tests.llm.texts import random_words, read_parquet_table, add_conflicting_columns

MARKUP = [" ", *"< > </ <![ <!-- &# p li h1 main article <a href= x ' =".split()]
PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, FOUR = (" ".join(random_words(seed, 50)) for seed in range(4))
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{word}>{word} news</a>" for word in random_words(9, 40))
    + "</ul>"
)


def test_density_and_density_sum_match_formula():
    elements, texts = dom.parse_html(
        "<div><p>aaaaaaaa<a href=x>bb</a></p><p>cccccc</div><p>dddd"
    )
    densities = TextDensities(elements, texts, [False] * len(elements))
    log_base = math.log(16 / 14 * 2 + 2 / 20 * 16 + math.e)
    assert densities.density[1] == pytest.approx(
        16 / 3 * math.log(16 / 2 * 3 / 1, log_base)
    )
    assert densities.density_sum[1] == pytest.approx(
        densities.density[2] + densities.density[4]
    )


def test_density_finds_article_without_semantic_markup():
    page = f"""<div>{LINKS}</div><div>We use crumbs to track you.</div>
        <div><h1>Title</h1><div><p>{ONE}<p>Short.</p>{LINKS}<p>{TWO} <a href=x>source</a></div>
        <div>{LINKS}</div></div><div><p>All rights reserved.</p><a href=y>Imprint</a></div>"""
    assert html_to_main_text(page) == f"Title\n\n{ONE}\n\nShort.\n\n{TWO} source"


def test_extracts_article_split_across_two_containers():
    page = f"""<div><div><p>{ONE}<p>{TWO}<p>{ONE}</div></div><div>{LINKS}</div>
        <div><div><p>{THREE}<p>{FOUR}<p>{THREE}</div></div>"""
    assert html_to_main_text(page).split("\n\n") == [ONE, TWO, ONE, THREE, FOUR, THREE]


def test_keeps_siblings_of_markup_heavy_paragraph():
    page = f"""<div>{LINKS}</div><div><p>Before.<p>{ONE} <b>a</b> <i>b</i> <u>c</u> {TWO}
        <ul><li>After.</ul></div><div>All rights reserved.</div>"""
    assert html_to_main_text(page) == f"Before.\n\n{ONE} a b c {TWO}\n\nAfter."


def test_prefers_dense_text_over_teasers_in_article_tags():
    teasers = "<article><h2><a href=x>Other story</a></h2><p>Read on.</p></article>" * 3
    page = f"<div><h1>Title</h1><p>{ONE}<p>{TWO}</div><div>{teasers}</div>"
    assert html_to_main_text(page) == f"Title\n\n{ONE}\n\n{TWO}"


def test_density_finds_sample_articles_without_article_tags(medium_dir):
    for page in read_parquet_table(medium_dir, "pages").html:
        assert html_to_main_text(
            re.sub(r"(</?)article>", r"\1div>", page)
        ) == html_to_main_text(page)


def test_removes_marked_boilerplate_regardless_of_length():
    page = f"""<head><title>Tab</title><style>p {{}}</style></head>
        <form class="has-sidebar"><header><h1>Site</h1></header><nav>{ONE}</nav>
        <main><article><header><h1>Title</h1></header><p>Body <script>"</p>"</script>text.
        <div class="inlineAd">{ONE}</div><p hidden>{TWO}</p><p class="lead shadow">More.</p>
        <form><label>{TWO}</label></form><footer>{THREE}</footer></article>
        <section id="comments"><article><p>{ONE}<p>{TWO}<p>{THREE}</article></section></main>
        <div role="dialog">{FOUR}</div><aside>{FOUR}</aside></form><!-- {ONE} -->"""
    assert html_to_main_text(page) == "Title\n\nBody text.\n\nMore."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just text", "just text"),
        ("<article><p> a\n\t<b>b</b>c<br>d <p>e", "a bc d\n\ne"),
        ("<p>&lt;e&gt;&nbsp;&amp;amp; &#x1F3C0;", "<e> &amp; 🏀"),
        (
            "<main>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f</table></i>",
            "\n\n".join("abcdef"),
        ),
        ("<article>first</article><article>other</article>", "first"),
        ("<nav>menu</nav><script>unclosed", ""),
        ("<![odd]><p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_handles_blocks_entities_ties_and_malformed_markup(page, text):
    assert html_to_main_text(page) == text


@given(st.lists(st.sampled_from(MARKUP)))
def test_normalizes_whitespace_for_arbitrary_markup(parts):
    text = html_to_main_text("".join(parts))
    assert text == "\n\n".join(" ".join(block.split()) for block in text.split("\n\n"))


def test_returns_one_output_row_per_input_row(spark):
    long_text = "\n\n".join([ONE] * 3000)
    rows = [(None, None, None), (1, "u", ""), (2, "u", "<p>🏀"), (2, "u", "<p>🏀")]
    pages_df = create_local_dataframe(
        spark, [*rows, (3, "u", f"<p>{ONE}" * 3000)], PAGES_SCHEMA
    )
    expected = [(None, None, "", 0), (1, "u", "", 0), *[(2, "u", "🏀", 1)] * 2]
    actual = extract_main_text(add_conflicting_columns(pages_df)).collect()
    assert actual == [*expected, (3, "u", long_text, len(long_text))]
    assert (
        extract_main_text(create_local_dataframe(spark, [], PAGES_SCHEMA)).collect()
        == []
    )


def test_job_extracts_article_from_each_page(spark, medium_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            html.unescape(re.sub(r"<br?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in lines if words)

    result_pdf = jobs.extract_articles(spark, medium_dir).toPandas()
    joined_pdf = result_pdf.merge(
        read_parquet_table(medium_dir, "pages"), how="right", validate="1:1"
    )
    assert list(joined_pdf.text) == list(map(extract_expected_text, joined_pdf.html))
