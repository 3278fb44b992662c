import html
import math
import random
import re

import pytest

from sectorstats.llm import html_text
from sectorstats.llm.html_text import extract_main_text, html_extraction, main_text
from tests.compare import assert_rows, data_dir
from tests.llm.corpus import PAGE_SCHEMA, frame, generate_text, sample_rows

BLOCKS = [
    "A headline",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 40),
]
HEADLINE, (LEAD, SHORT, LONG, LAST) = f"<h1>{BLOCKS[0]}</h1>", (
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
TEXT = LEAD + SHORT + LONG + LAST
STORY = HEADLINE + TEXT
LINKS = "".join(
    f'<li><a href="/{number}">Section {number}</a></li>' for number in range(12)
)
COMMENTS = "".join(
    f"<div><a href='/u'>Reader</a><p>{generate_text(number, 70)}</p></div>"
    for number in range(10, 16)
)
TEASERS = "".join(
    f"<p><a href='/{number}'>Story {number}</a> and why it matters</p>"
    for number in range(8)
)

LAYOUTS = {
    "semantic tags": f"<header>Site</header><nav><ul>{LINKS}</ul></nav><main><article>{STORY}</article></main>"
    f"<aside>{generate_text(4)}</aside><footer>{generate_text(5)}</footer>",
    "nothing but density": f"<div><ul>{LINKS}</ul></div><div><div>{STORY}</div><div><ul>{LINKS}</ul></div></div>"
    "<div>All rights reserved. <a href='/'>Imprint</a></div>",
    "a table": f"<table><tr><td><ul>{LINKS}</ul><td>{STORY}<tr><td>Contact us</table>",
    "longer comments": f"<div class='post'>{STORY}</div><section id='comments'>{COMMENTS}</section>",
    "furniture inside": f"<article>{STORY}<div class='ad-slot'>{generate_text(6)}</div><form>Sign up<input></form>"
    f"<ul>{LINKS}</ul><script>write('<p>no</p>')</script><p hidden>no</p><!-- no --></article>",
    "a wrapping form": f"<form><div class='cookieNotice'>{generate_text(7)}</div><div>{STORY}</div></form>",
    "a form without a headline": f"<form><ul>{LINKS}</ul><div><h2>{BLOCKS[0]}</h2>{TEXT}</div></form><div>(c) us</div>",
    "a trait of the wrapper": f"<div class='content has-sidebar'><h2>{BLOCKS[0]}</h2>{TEXT}</div>",
    "a wrapper named like furniture": f"<div class='left-sidebar'><div id='sidebar'>{generate_text(8)}</div><div>{STORY}</div>",
    "a headline before the article": f"{HEADLINE}<article class='post category-social'>{TEXT}</article>",
    "a telling word in an id": f"<article>{HEADLINE}{LEAD}{SHORT}<section id='related-work'>{LONG}</section>{LAST}",
    "a discussion beside": f"<div>{STORY}</div><div id='discussion'>{COMMENTS}</div>",
    "a discussion within": f"<main>{STORY}<div id='discussion'><h2>Six replies</h2>{COMMENTS}</div></main>",
    "unmarked comments": f"<div>{STORY}</div><div>{COMMENTS}</div>",
    "inner articles": f"<article>{STORY}<section>{COMMENTS.replace('div>', 'article>')}</section></article>",
    "an opinion piece": f"<div class='content tone-comment'>{STORY}</div><div id='comments'>{COMMENTS}</div>",
    "long names of adverts": f"<main>{STORY}<div id='div-gpt-ad-1-0'>{generate_text(6)}</div><p class='ad-wide'>Buy</main>",
    "ids from the text": f"<div><h1 id='cookies'>{BLOCKS[0]}</h1><section id='data-sharing'>{TEXT}</section></div>",
    "the header of an entry": f"<div><div class='entry-header'>{HEADLINE}</div><div class='entry'>{TEXT}</div></div>",
    "two headers": f"<header>Site</header><div><header>{HEADLINE}</header>{TEXT}</div>",
    "an unmarked legal notice": f"<ul>{LINKS}</ul><div>{STORY}</div><div><p>&copy; 2020 {generate_text(7, 12)}</p></div>",
    "two parts": f"<div>{HEADLINE}{LEAD}{SHORT}{LONG}</div><div><ul>{LINKS}</ul></div><div>{LAST}</div>",
    "teasers": f"<div>{TEASERS}</div><div>{STORY}</div><div>{TEASERS}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<html><head><title>Site</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize("around", ["main", "article", "div", "body"])
def test_keeps_short_sections_next_to_long_section(around):
    paragraphs = [generate_text(number, 90) for number in range(12)]
    sections = f"<section><p>{'<p>'.join(paragraphs)}</section><section id='discussion'><h2>Discussion</h2><p>None.</section>"
    page = f"<nav><ul>{LINKS}</ul></nav><{around}>{HEADLINE}<p>A lead.</p>{sections}</{around}>"
    assert main_text(page) == "\n".join(
        [BLOCKS[0], "A lead.", *paragraphs, "Discussion", "None."]
    )


@pytest.mark.parametrize("constant", [0.0, 1.0])
@pytest.mark.parametrize("layout", ["teasers", "furniture inside"])
def test_extraction_depends_on_text_density(monkeypatch, layout, constant):
    monkeypatch.setattr(html_text, "_composite_density", lambda node, body: constant)
    assert main_text(LAYOUTS[layout]) != "\n".join(BLOCKS)


def random_tree(rng, depth):
    """Generate a ``(tag, children)`` tree with text leaves. Few text lengths and repeated subtrees produce many ties."""
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(["a", "b", "blockquote"]), ["x" * rng.choice([1, 8, 60])]
    return "div", [
        random_tree(rng, depth - 1) for _ in range(rng.randint(1, 3))
    ] * rng.randint(1, 2)


def markup(tree):
    return (
        tree
        if isinstance(tree, str)
        else f"<{tree[0]} href>{''.join(map(markup, tree[1]))}</{tree[0]}>"
    )


def list_subtrees(tree):
    return [tree] + (
        []
        if isinstance(tree, str)
        else [subtree for child in tree[1] for subtree in list_subtrees(child)]
    )


def reference_density(tree, body):
    def count_chars_and_tags(root):
        chars = sum(len(node) for node in list_subtrees(root) if isinstance(node, str))
        link_chars = sum(
            len(node[1][0]) for node in list_subtrees(root) if node[0] == "a"
        )
        tags = [
            node[0] for node in list_subtrees(root)[1:] if not isinstance(node, str)
        ]
        return chars, link_chars, len(tags) or 1, tags.count("a") or 1

    (chars, link_chars, tags, links), (body_chars, body_link_chars, _, _) = (
        count_chars_and_tags(tree),
        count_chars_and_tags(body),
    )
    link_penalty = (
        chars / (chars - link_chars or 1) * (link_chars or 1)
        + body_link_chars / body_chars * chars
    )
    return (
        chars
        / tags
        * math.log(chars / (link_chars or 1) * tags / links)
        / math.log(math.log(link_penalty + math.e))
    )


def test_best_subtree_matches_recursive_reference_and_breaks_ties_by_document_order():
    rng, n_ties = random.Random(6), 0
    for _ in range(150):
        body = ("body", [random_tree(rng, 2) for _ in range(2)] * rng.randint(1, 2))
        density_sums = {
            position: round(sum(reference_density(child, body) for child in node[1]), 6)
            for position, node in enumerate(list_subtrees(body))
            if node[0] in ("body", "div")
        }
        best_positions = [
            position
            for position, density_sum in density_sums.items()
            if density_sum == max(density_sums.values())
        ]
        n_ties += len(best_positions) > 1
        assert (
            html_text._ScoredPage(markup(body)).best_path()[0].start
            == best_positions[0]
        )
    assert n_ties > 20


@pytest.mark.parametrize(
    "page, text",
    [
        (
            '<p>Up to <span class="share-price">42 euro</span> <i class="ad">now</i>',
            "Up to 42 euro now",
        ),
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&#x1F600; </p><p></p><p>d<br>e",
            "a bc &lt; é😀\nd\ne",
        ),
        (
            "<p>see <a href='/'>this link</a>.<ul><li>one<li>two</ul>",
            "see this link.\none\ntwo",
        ),
        ("<p><b>open<p>next</b> still</i></div>", "open\nnext still"),
        ("plain & <3", "plain & <3"),
        ("<![unknown]><p>a &#" + "9" * 5000 + ";", "a \N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>menu</nav>", ""),
    ],
    ids=[
        "inline",
        "spacing",
        "links and lists",
        "misnested",
        "no markup",
        "malformed",
        "deep",
        "all furniture",
    ],
)
def test_extracts_text_blocks_from_edge_case_markup(page, text):
    assert main_text(page) == text


def test_handles_null_duplicate_large_and_empty_input(spark):
    paragraphs = [f"Paragraph {number}." for number in range(30_000)]
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>a"),
        (2, "u", "<p>a"),
        (3, "u", "<p>".join(["", *paragraphs])),
    ]
    expected = [
        (1, None, ""),
        (None, "u", ""),
        (2, "u", "a"),
        (2, "u", "a"),
        (3, "u", "\n".join(paragraphs)),
    ]
    assert_rows(extract_main_text(frame(spark, rows, PAGE_SCHEMA)), expected)
    assert extract_main_text(frame(spark, [], PAGE_SCHEMA)).isEmpty()


def test_job_extracts_article_element_text_from_sample_pages(spark):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in blocks
                ),
            )
        )

    pages = sample_rows("pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows(html_extraction(spark, data_dir("sf0.01")), expected)
