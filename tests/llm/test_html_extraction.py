"""Test main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest

from materia.llm.html_extraction import extract_main_text
from materia.llm.html_lines import extract_candidate_lines
from materia.llm.inputs import SCHEMAS
from materia.llm.queries import page_articles
from tests.llm.corpus import table
from tests.support.data import assert_rows_equal

MARKUP_CASES = {
    "<p>a &amp;\n b<br>c<b>d</b>&nbsp;&#233;&lt;p&gt;<p>e": ["a & b cd é<p>", "e"],
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a<hr>b": [
        "a",
        "b",
    ],
    "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e": ["a", "b", "c", "d", "e"],
    "<nav>n</nav><div class='cookie-notice'>c</div><p>a</p><form>f</form><p hidden>h": [
        "a"
    ],
    "<div><a href=/>Home</a> | <a href=/x>More</a></div><p>See <a href=/y>this</a>": [
        "See this"
    ],
    "<header><h1>Site</h1></header><div>x</div><article><header><h1>T</h1>By me</header><p>a"
    "<aside>s</aside><section id=comments><article><p>c</article></section></article>y": [
        "T",
        "a",
    ],
    "<form><div class=with-sidebar><main><p>a<div class=sidebar>s</div></main></div></form>": [
        "a"
    ],
    "<div><h1>T</h1><p>the long story</div><div><p>junk</div>": ["T", "the long story"],
    "<article><h1>T</h1><p>cut off <a hre": ["T", "cut off"],
    "<![odd[x]]></div></b>a&#" + "9" * 5000 + ";": ["a"],
    "<div>" * 20_000 + "deep": ["deep"],
}


def page(section, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from content."""
    lines = [
        "Welcome to our site",
        f"All about {section}",
        *paragraphs,
        "Thanks for reading",
    ]
    return f"<title>{paragraphs[0]}</title>" + "".join(
        f"<div>{line}</div>" for line in lines
    )


def extract(spark, rows):
    return extract_main_text(table(spark, rows, SCHEMAS["pages"])).select(
        "page_id", "text"
    )


@pytest.mark.parametrize("markup", MARKUP_CASES, ids=range(len(MARKUP_CASES)))
def test_extracts_candidate_lines_from_markup(markup):
    assert [line.text for line in extract_candidate_lines(markup)[1]] == MARKUP_CASES[
        markup
    ]


def test_removes_boilerplate_shared_with_nearest_url(spark):
    articles = {
        page_id: [f"Story {page_id}", f"More on {page_id}"] for page_id in range(40)
    }
    articles[3].append("Welcome to our site")
    articles[4] += [f"Line {line}" for line in range(20_000)]
    articles[11].append("A quote"), articles[13].append("A quote")
    sections = ["cats", "dogs"]
    rows = [
        (
            n,
            f"https://a.example/{sections[n % 2]}/{n:02d}",
            page(sections[n % 2], *article),
        )
        for n, article in articles.items()
    ]
    assert_rows_equal(
        extract(spark, rows),
        [(n, "\n\n".join(article)) for n, article in articles.items()],
    )


def test_duplicate_pages_different_hosts_and_edge_case_rows(spark):
    page_one = page("cats", "One")
    page_two = page("cats", "Two")
    full_text = "Welcome to our site\n\nAll about cats\n\nTwo\n\nThanks for reading"
    rows = [
        (1, "http://a.example/1", page_one, "One"),
        (1, "http://a.example/1", page_one, "One"),
        (None, "https://A.example/1/?utm_source=x#top", page_one, "One"),
        (2, "http://a.example/2", page_two, "Two"),
        (3, "http://a.example/2-print", page_two, "Two"),
        (3, "http://a.example/3", page("cats", "Three"), "Three"),
        (4, "http://b.example/2", page_two, full_text),
        (5, None, page_two, full_text),
        (6, "http://a.example/15", None, ""),
        (7, "not a url", "", ""),
    ]
    assert_rows_equal(
        extract(spark, [row[:3] for row in rows]), [(row[0], row[3]) for row in rows]
    )


def test_keeps_article_paragraphs_shared_across_pages(spark):
    markup = "<article><h1>{}</h1><p>A quote</p><div>Tell your friends</div></article>"
    rows = [(n, f"http://a.example/{n}", markup.format(n)) for n in range(3)]
    assert_rows_equal(extract(spark, rows), [(n, f"{n}\n\nA quote") for n in range(3)])


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(markup):
        inner_html = "".join(re.findall("(?s)<article>(.*)</article>", markup or ""))
        blocks = [
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        ]
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in sample.rows("pages")
    ]
    result_df = page_articles(spark, sample.path).select(
        "page_id", "url", "text", "n_chars"
    )
    assert_rows_equal(result_df, [(*row, len(row[2])) for row in expected])


def test_empty_table(spark):
    assert extract(spark, []).collect() == []
