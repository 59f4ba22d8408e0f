"""Tests for main text extraction. All sites are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sort_rows, generate_paragraphs, generate_text
from thermotide.llm import queries
from thermotide.llm.main_text import extract_main_text

ARTICLE_TEXT = generate_text(1, 40)

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a <b>b</b>c\n\t d<p>e &amp;lt; &#x1F642;&nbsp;&eacute;<br>f": "a bc d\ne &lt; 🙂 é\nf",
    "<p>1 < 2 and 3 > 2</p><p title='a>b'>x</p><p": "1 < 2 and 3 > 2\nx",
    '<script>s = "</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><p>yes<!-- open': "yes",
    "<title>no</title><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>": "a\nb\nc\nd",
    "<p>a<button>no</button><svg><text>no</text></svg> b</p><p hidden>no</p>": "a b",
    "<header>no</header><nav>no</nav><p>yes</p><aside>no</aside><footer>no": "yes",
    f"<p>{ARTICLE_TEXT}</p><div class='cookie-notice'>no</div><form><p>no</form>": ARTICLE_TEXT,
    f"<div><a href=/a>Home</a> | <a href=/b>About</a></div><p>{ARTICLE_TEXT}": ARTICLE_TEXT,
    "<p>see <a href=/a>this</a> for much more</p>": "see this for much more",
    f"<p>no</p><article><header><h1>T</h1><p>no</header><p>{ARTICLE_TEXT}</article>": f"T\n{ARTICLE_TEXT}",
    f"<article><h1>T</h1><p>a</p><section id=comments><p>{ARTICLE_TEXT}</section></article>": "T\na",
    f"<article><p>a</article><div id=comments><article><p>{ARTICLE_TEXT}</article></div>": "a",
    f"<form><div class=has-sidebar><h1>T</h1><p>{ARTICLE_TEXT}</p></div></form>": f"T\n{ARTICLE_TEXT}",
    f"<p>no<div><div><h1>T</h1><p>a</div><p>{ARTICLE_TEXT}</div><div><p>no</div>": f"T\na\n{ARTICLE_TEXT}",
    "<div class='shadow loaded'><h2 id=comments>On comments</h2></div>": "On comments",
    f"<div><h1>T</h1><p>a</div><div><div><h3>2 Comments</h3></div><p>{ARTICLE_TEXT}</div>": "T\na",
    "<article><p>a<h2>Kommentare (1)</h2><h3>no</h3><p>no<h2>U</h2><p>b</article>": "a\nU\nb",
    "<p>a<h3>1 reply</h3><p>no<h3>Leave a Reply</h3><p>no": "a",
    "<h1>T</h1><h4>3 comments</h4><p>a<h2>Comments</h2><p>b": "T\n3 comments\na\nComments\nb",
    "<div>" * 50_000 + "deep" + "</p></span>" * 50_000: "deep",
    "<p>a" * 100_000: "\n".join("a" * 100_000),
}


def run_extraction(spark, rows) -> list[tuple]:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return sort_rows(extract_main_text(pages_df).select("page_id", "text").collect())


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


@pytest.fixture(scope="module")
def single_texts(spark) -> dict[int, str]:
    return dict(
        run_extraction(
            spark, [(n, None, page) for n, page in enumerate(SINGLE_PAGE_CASES)]
        )
    )


@pytest.mark.parametrize("number", range(len(SINGLE_PAGE_CASES)))
def test_extracts_text_from_single_page(single_texts, number):
    assert single_texts[number] == list(SINGLE_PAGE_CASES.values())[number]


def test_unlabelled_template_removal_is_scoped_to_host(spark, either_join):
    def build_page(page_id: int) -> str:
        header = f"<div id=x{page_id}><p>Welcome</p>to the site</div>"
        footer = "<div>Small print</div>"
        return f"{header}<div>{to_html_paragraphs(generate_paragraphs(page_id, 2))}</div>{footer}"

    urls = [
        "http://a.example/1",
        "HTTPS://A.example:80/2",
        "//me@a.example?3",
        "a.example/4",
    ]
    urls += ["http://b.example/1", None, "/no/host"]
    rows = [(page_id, url, build_page(page_id)) for page_id, url in enumerate(urls)]
    expected = [
        (page_id, "\n".join(generate_paragraphs(page_id, 2)))
        for page_id in range(len(urls))
    ]
    expected[4:] = [
        (n, f"Welcome\nto the site\n{text}\nSmall print") for n, text in expected[4:]
    ]
    duplicate_row = rows[0]
    null_id_row = (None, *rows[1][1:])
    actual = run_extraction(spark, [*rows, duplicate_row, null_id_row])
    assert actual == sort_rows([*expected, expected[0], (None, expected[1][1])])


def test_removes_unlabelled_templates_from_every_section_of_large_host(
    spark, either_join
):
    rows, expected = [], []
    for page_id in range(400):
        notice = generate_text(page_id % 40, 30)
        advert = generate_text(100 + page_id % 47, 200)
        title_lines, lines = [f"Story {page_id}"] * (
            page_id % 3 > 0
        ), generate_paragraphs(page_id + 1, 2)
        heading = "".join(f"<h1>{title}</h1>" for title in title_lines)
        page = f"<div>{heading}{to_html_paragraphs([notice, *lines])}<div>{advert}</div></div>"
        rows.append((page_id, f"http://hot.example/{page_id}", page))
        expected.append((page_id, "\n".join(title_lines + lines)))
    assert run_extraction(spark, rows) == sort_rows(expected)


def test_preserves_near_duplicates_quotations_and_tagged_articles_on_large_host(spark):
    rows, expected = [], []
    for page_id in range(300):
        lines = generate_paragraphs(page_id, 2) + ["A rare quotation."] * (
            page_id % 100 == 99
        )
        page = to_html_paragraphs(lines)
        if page_id < 10:
            lines = [*generate_paragraphs(500, 5), f"Edition {page_id}"]
            page = to_html_paragraphs(lines)
        elif page_id < 20:
            lines = ["Reprint", *generate_paragraphs(501, 5), f"Edition {page_id}"]
            page = f"<h1>Reprint</h1><div>{to_html_paragraphs(lines[1:-1])}</div><p>{lines[-1]}</p>"
        elif page_id < 30:
            page = f"<article>{to_html_paragraphs(lines)}<h2>Comments</h2><div>A chapter.</div></article>"
            lines = [*lines, "Comments", "A chapter."]
        notice = f"<div>You are in section {page_id // 30}</div>"
        rows.append((page_id, f"http://hot.example/{page_id}", page + notice))
        expected.append((page_id, "\n".join(lines)))
    assert run_extraction(spark, rows) == sort_rows(expected)


def test_removes_comments_under_heading_repeated_across_host(spark):
    def build_page(page_id: int) -> str:
        comments = to_html_paragraphs(generate_paragraphs(page_id + 10, 9))
        return f"{to_html_paragraphs(generate_paragraphs(page_id, 2))}<div><h3>Comments</h3>{comments}</div>"

    rows = [
        (page_id, f"http://a.example/{page_id}", build_page(page_id))
        for page_id in range(4)
    ]
    assert run_extraction(spark, rows) == [
        (n, "\n".join(generate_paragraphs(n, 2))) for n in range(4)
    ]


def test_removes_donation_boilerplate_but_preserves_duplicates_and_quotations(spark):
    rows, expected = [], []
    for i in range(24):
        article_lines = generate_paragraphs(0 if i < 10 else i, 3) + [
            "A popular quotation."
        ] * (i % 2)
        near_duplicate = [*generate_paragraphs(50, 5), f"Edition {i}"]
        sites = [
            (
                "a",
                f"<article>{to_html_paragraphs(article_lines)}<div>Give us money</div></article>",
                article_lines,
            ),
            (
                "b",
                to_html_paragraphs(generate_paragraphs(60, 3)),
                generate_paragraphs(60, 3),
            ),
            (
                "c",
                f"<article>{to_html_paragraphs(near_duplicate)}</article>",
                near_duplicate,
            ),
        ]
        if i > 20:
            sites.append(("small", *sites[0][1:]))
        for host, page, lines in sites:
            expected.append((len(rows), "\n".join(lines)))
            rows.append((len(rows), f"http://{host}.example/{i}", page))
    assert run_extraction(spark, rows) == sort_rows(expected)


def test_page_texts_query_extracts_articles_from_sample_data(spark, medium_dir):
    expected = []
    for page in pq.read_table(f"{medium_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    actual_df = queries.page_texts(spark, medium_dir).drop("n_template_blocks")
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
