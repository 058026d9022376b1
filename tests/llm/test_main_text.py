import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.html_blocks import blocks_of
from cartpath.llm.main_text import (
    Split,
    example_pages,
    extract_main_text,
    fit_block_tree,
)
from cartpath.sources.literals import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import prose, read_sample_rows, with_conflicting_columns

FIRST, SECOND, NOISE = (" ".join(prose(seed, 40).split()) for seed in range(3))
LINKS = "".join(f'<div><a href="/{n}">Section {n}</a></div>' for n in range(3))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
FRAGMENTS = [
    *"< > </ <! -- <p> </p> <a </a> <div> </div> <br> <li> <script = \" ' & # x".split(),
    " ",
]

# Synthetic layouts that are not in the decision tree's training data. All contain the same article.
LAYOUTS = (
    f"<header>{NOISE}</header><article>{ARTICLE_HTML}<div id='comments'><p>{NOISE}</div></article><aside><p>{NOISE}</aside>",
    f"<body class='has-sidebar'><form><main>{ARTICLE_HTML}<form><p>{NOISE}</form></main><p>{NOISE}</p></form>",
    f'<div class="cookieNotice">{NOISE}</div><div class="entry-content">{ARTICLE_HTML}{LINKS}</div><div>{NOISE}</div>',
    f'<DIV CLASS=Sidebar><P>{NOISE}</DIV><div>{ARTICLE_HTML}</div><p style="display: none">{NOISE}</p><footer>{NOISE}',
    f"{LINKS}<div>Sign up</div>{LINKS}<div>{ARTICLE_HTML}</div>{LINKS}<div>All rights reserved</div>",
)


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(example_pages(spark))


def run_extraction(spark, tree, rows):
    pages = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    return extract_main_text(with_conflicting_columns(pages), tree)


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a\n\t b&nbsp;c</p><p> </p>d", ["a b c", "d"]),
        (
            "un<b>broken</b> &lt;p&gt; &amp;amp; &#x41;&#0000000066; 1 < 2",
            ["unbroken <p> &amp; AB 1 < 2"],
        ),
        ("one<br>line<br> <br>another", ["one line", "another"]),
        (
            '<script>"</p><p>x"</script>a<!-- <p>b --><style>p>b{}</STYLE>c<svg/>d',
            ["acd"],
        ),
        ("<a title='a > b' href=\"x>\">text</a><p", ["text"]),
        ("a<!-- never closed <p>b", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_blocks_have_clean_text(page, texts):
    assert [block.text for block in blocks_of(page)] == texts


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    assert all(
        block.n_words and 0 <= block.link_density <= 1
        for block in blocks_of("".join(fragments))
    )


def test_extraction_handles_unseen_layouts_and_edge_cases(spark, tree):
    article_text = f"A title\n\n{FIRST}\n\nYes.\n\n{SECOND}"
    cases = [
        (n, f"https://example.org/{n}", page, article_text)
        for n, page in enumerate(LAYOUTS)
    ]
    cases += [
        cases[0],
        (None, None, None, ""),
        (7, "", "", ""),
        (8, None, f"<nav>{NOISE}</nav>", ""),
    ]
    cases += [
        (
            9,
            None,
            "<article>" + "<div>\U0001f9f8 deep" * 20_000,
            "\n\n".join(["\U0001f9f8 deep"] * 20_000),
        )
    ]
    actual = run_extraction(spark, tree, [case[:3] for case in cases])
    assert_same_rows(
        actual, [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    )
    assert not run_extraction(spark, tree, []).collect()


def test_tree_learns_from_neighbouring_block_features(spark):
    page = '<p>kept<p>kept<p><a href="/">link</a><p>dropped' * 3
    train_pages = create_local_dataframe(
        spark, [(page, "kept\n\nlink"), (None, None)], "html string, main_text string"
    )
    assert fit_block_tree(train_pages) == Split(
        "previous_link_density", 0.5, True, False
    )
    assert fit_block_tree(train_pages.limit(0)) is True


def test_capped_training_sample_includes_later_pages(spark):
    menus = [(f"<nav>menu {n}</nav>", "") for n in range(100)]
    articles = [(f"<article>story {n}</article>", f"story {n}") for n in range(100)]
    train_pages = create_local_dataframe(
        spark, menus + articles, "html string, main_text string"
    ).coalesce(1)
    assert fit_block_tree(train_pages, max_blocks=40) == Split("zone", 1.5, False, True)


def test_sample_main_text_matches_article_elements(spark, sample_dir):
    def extract_article(row: dict) -> tuple:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        return row["page_id"], row["url"], text, len(text)

    assert_same_rows(
        queries.page_texts(spark, sample_dir),
        map(extract_article, read_sample_rows(sample_dir, "pages")),
    )
