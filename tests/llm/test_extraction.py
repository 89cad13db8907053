"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest

from mirante.llm.extraction import extract_text
from mirante.llm.markup import FURNITURE, page_lines
from tests.llm.support import table
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<title>t</title><p>a &amp;\n b&nbsp; <b>c</b>d<p>&lt;e&gt; &#233;<br>f",
            ["a & b cd", "<e> é", "f"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<p>cut off <a href='", ["cut off"]),
        ("<p>kept<script>never closed", ["kept"]),
        (
            "<header>x</header><nav><p>x</nav><p>a</p><aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        (
            "<div>x</div><article><header><h1>a</h1></header>b<footer>x</footer></article><p>x",
            ["a", "b"],
        ),
        ("<main><p>a<section id=comments><article>x</article></section></main>", ["a"]),
        (
            "<p class='cookie-notice'>x<p>a <span class=ad>x</span>b<button>x</button><div hidden>x</div>",
            ["a b"],
        ),
        (
            "<body class=nav><div class='has-sidebar download'>a</div><a href=/>x</a> | <a href=/>x</a>",
            ["a"],
        ),
        (
            "<ul><li class=share>x<li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("<h2 id=share-prices>a</h2><p class=ad3f9>b<p id=ad2>x", ["a", "b"]),
        ("<form><nav>x</nav><main><p>a</main></form>", ["a"]),
    ],
)
def test_page_lines_separates_content_from_boilerplate(page, expected):
    assert [line for line, role in page_lines(page) if role != FURNITURE] == expected


def build_plain_html(section: str, *paragraphs: str) -> str:
    return "".join(
        f"<div>{line}</div>" for line in ["Site", section, *paragraphs, "Imprint"]
    )


def assert_extracted_texts(spark, cases, **options):
    pages_df = table(spark, "pages", [(None, url, page) for url, page, _ in cases])
    extracted_df = extract_text(pages_df.withColumnRenamed("score", "text"), **options)
    assert_same_rows(
        extracted_df.select("url", "text", "path"),
        [(url, text, "extra") for url, _, text in cases],
    )


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_template_without_semantic_markup_using_nearest_page(
    spark, many_partitions, use_markup
):
    pages = [("news", 1), ("news", 2), ("news", 3), ("sport", 4), ("sport", 5)]
    cases = [
        (
            f"https://a.example/{section}/{n}",
            build_plain_html(section, f"{n}", "x" * n),
            f"{n}\n{'x' * n}",
        )
        for section, n in pages
    ]
    cases += [
        (
            "http://A.example/news/1/?utm=feed#top",
            build_plain_html("news", "1", "x", "updated"),
            "1\nx\nupdated",
        ),
        (
            "https://a.example/news/10",
            build_plain_html("news", "Site", "own"),
            "Site\nown",
        ),
        (
            "https://b.example/1",
            build_plain_html("b", "copied"),
            "Site\nb\ncopied\nImprint",
        ),
        ("https://b.example/1a", build_plain_html("b", "copied"), "copied"),
        ("https://b.example/2", build_plain_html("b", "other"), "other"),
        (
            "https://alone.example/",
            build_plain_html("news", "own"),
            "Site\nnews\nown\nImprint",
        ),
    ]
    assert_extracted_texts(spark, cases, use_markup=use_markup)


def test_keeps_shared_prose_and_removes_shared_boilerplate_within_article(spark):
    page = "<div class=ad>{0}</div><article><h1>{0}</h1><p>Quoted by all.</p><div>Print this page</div></article>"
    assert_extracted_texts(
        spark,
        [
            (f"//a.example/{n}", page.format(n), f"{n}\nQuoted by all.")
            for n in range(3)
        ],
    )


def test_extraction_handles_edge_cases(spark):
    long_articles = [[f"{name} {i}" for i in range(40_000)] for name in "ab"]
    cases = [
        (None, None, ""),
        (None, "<p>no address", "no address"),
        ("not an address", "<p>no address<p>either", "no address\neither"),
        ("https://a.example/null", None, ""),
        ("https://a.example/empty", "", ""),
        (
            "https://deep.example/",
            "<div><b>" * 50_000 + "deep" + "</i>" * 50_000,
            "deep",
        ),
        *[
            (
                "https://long.example/a",
                build_plain_html("news", *long_articles[0]),
                "\n".join(long_articles[0]),
            )
        ]
        * 2,
        (
            "https://long.example/b",
            build_plain_html("news", *long_articles[1]),
            "\n".join(long_articles[1]),
        ),
    ]
    assert_extracted_texts(spark, cases)
