"""Tests for main content extraction. All HTML pages are synthetic, and some are deliberately malformed."""

import random
import re

import pytest

from cratewise.llm import extraction
from cratewise.llm.dom import Page
from cratewise.llm.extraction import composite_density, extract_main_text, main_text
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    collect_sorted,
    make_long_text,
    random_text,
    with_clashing_columns,
)

RNG = random.Random(11)
PARAGRAPHS = [random_text(RNG, size) for size in (70, 3, 45, 90)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{random_text(RNG, 3)}</a>' for i in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>{random_text(RNG, 1)}</b><p>{random_text(RNG, 150)}</p></div>"
    for _ in range(9)
)
SECTIONED_BODY = "".join(
    f"<section><p>{paragraph}</p></section>" for paragraph in PARAGRAPHS
)

LAYOUTS = {
    "only density": f"<div>{LINKS}</div><div>Buy now</div><div><h1>Title</h1>{BODY}</div><div>All rights kept</div>",
    "nested": f"<div><div>{LINKS}</div><div><h1>Title</h1><div>{BODY}<div><h3>More</h3>{LINKS}</div></div></div></div>",
    "table": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br><br>'.join(PARAGRAPHS)}<tr><td>Imprint</table>",
    "semantic": f"<header>Site</header><article><h1>Title</h1>{SECTIONED_BODY}<aside>{BODY}</aside></article><footer>x",
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1>{SECTIONED_BODY}{LINKS}</div><div>Buy now</div>",
    "teasers": f"<div><h1>Title</h1>{BODY}</div>"
    + f"<article><h2>Next</h2><p>{random_text(RNG, 9)}</article>" * 3,
    "long comments": f'<main><div><h1>Title</h1>{BODY}</div><div id="readerComments">{COMMENTS}</div></main>',
    "unnamed comments": f"<div>{LINKS}</div><div><h1>Title</h1>{BODY}</div><div><h3>Replies</h3>{COMMENTS}</div>",
    "articles as comments": f"<article><h1>Title</h1>{BODY}</article><section>"
    + f"<article>{BODY * 2}</article>" * 2,
    "unnamed notice": f"<div><p>{random_text(RNG, 300)}</p></div><div>{LINKS}</div><div><h1>Title</h1>{BODY}</div>",
    "boxed title": f"<div>{LINKS}</div><div><div class=a><h1>Title</h1></div><div class=b>{BODY}</div></div>",
    "lead": f"<div class=a><h1>Title</h1><p>{PARAGRAPHS[0]}</div><div class=b><p>{'<p>'.join(PARAGRAPHS[1:])}</div>",
    "article header": f"<header><h1>Site</h1></header><article><header><h1>Title</h1>By us</header>{BODY}</article>",
    "named header": f"<div><div class=post-header><h1>Title</h1></div><div>{BODY}</div></div><div>{LINKS}</div>",
    "wrapped": f'<form><div class="has-sidebar"><h1>Title</h1>{BODY}<div class="sidebar">Tags</div></div></form>',
    "interrupted": f'<div><h1>Title</h1><p class="ad">Buy</p><p hidden>x</p>{BODY}<form>Mail <input></form></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>Site</title><script>let end = "</p>";</SCRIPT><style>p{}</style></head>'
    assert main_text(f"{head}<body>{LAYOUTS[layout]}").split("\n") == [
        "Title",
        *PARAGRAPHS,
    ]


@pytest.mark.parametrize(
    "part", ["<p>{}</p>", "<div><p>{}</p></div>", "<div><h2>Step</h2><p>{}</p></div>"]
)
def test_body_after_title_and_lead_is_not_classified_as_comments(part):
    body = "".join(map(part.format, PARAGRAPHS))
    page = f"<div class=a><h1>Title</h1><p>{random_text(random.Random(1), 12)}</p></div><div class=b>{body}</div>"
    assert set(PARAGRAPHS) <= set(main_text(page).split("\n"))


@pytest.mark.parametrize(
    "page",
    [
        f"<article><div><p>{PARAGRAPHS[0]}</div><div><h1>Title</h1><p>{'<p>'.join(PARAGRAPHS[1:])}</div></article>",
        f"<div class=a>{BODY}</div><div class=b><h1>About us</h1><p>{random_text(RNG, 12)}</p></div>",
    ],
    ids=["introduction", "title of a small box"],
)
def test_keeps_article_text_before_title(page):
    assert set(PARAGRAPHS) <= set(main_text(page).split("\n"))


@pytest.mark.parametrize(
    "frame",
    ["{}", f"<div>{LINKS}</div><div>{{}}</div><div>Buy now</div>", "<main>{}</main>"],
)
@pytest.mark.parametrize("lead_words", [1, 12, 300])
@pytest.mark.parametrize(
    "body",
    [BODY, "<br>".join(PARAGRAPHS), SECTIONED_BODY.replace("section", "article")],
)
def test_keeps_body_outside_titled_article(frame, lead_words, body):
    lead = random_text(random.Random(1), lead_words)
    page = frame.format(
        f"<article><h1>Title</h1><p>{lead}</p></article><div>{body}</div>"
    )
    assert main_text(page).split("\n") == ["Title", lead, *PARAGRAPHS]


@pytest.mark.parametrize(
    "frame",
    ["{}", f"<div>{LINKS}</div><div>{{}}</div><div>Buy now</div>", "<main>{}</main>"],
)
@pytest.mark.parametrize("heading", [[], ["Part"]])
def test_keeps_content_split_across_sibling_articles(frame, heading):
    parts = [PARAGRAPHS[:1], PARAGRAPHS[1:2], PARAGRAPHS[2:]]
    heading_html = "".join(f"<h2>{text}</h2>" for text in heading)
    siblings_html = "".join(
        f"<article>{heading_html}<p>{'<p>'.join(part)}</article>" for part in parts
    )
    page = frame.format(f"<article><h1>Title</h1>{BODY}</article>{siblings_html}")
    assert main_text(page).split("\n") == [
        "Title",
        *PARAGRAPHS,
        *(line for part in parts for line in heading + part),
    ]


@pytest.mark.parametrize("tag", ["article", "main"])
def test_small_semantic_element_does_not_override_dense_content(tag):
    page = f"<div>{BODY}</div><{tag}><h1>About us</h1><p>{random_text(random.Random(1), 12)}</p></{tag}>"
    assert set(PARAGRAPHS) <= set(main_text(page).split("\n"))


@pytest.mark.parametrize("frame", ["{}", "<div>{}</div>", "<main>{}</main>"])
def test_excludes_teasers_and_labels_next_to_article(frame):
    teasers = (
        f"<article><h2>Next</h2><p>{random_text(random.Random(1), 9)}</article>" * 3
    )
    page = frame.format(
        f"<article><h1>Title</h1>{BODY}</article><div>Buy now</div><h3>More</h3>{teasers}"
    )
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "names", ["content has-sidebar", "post tag-cookies category-social", "noAds"]
)
def test_descriptive_css_classes_do_not_mark_article_as_boilerplate(names):
    page = f'<div class="{names}"><h2>Title</h2>{BODY}</div><p class=notice>Read this<div id=comments>{COMMENTS}'
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "tag, attributes", [("form", ""), ("div", 'class="sidebar-left"')]
)
def test_keeps_content_in_page_wrapper_without_h1(tag, attributes):
    page = f"<{tag} {attributes}><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div><footer>Imprint</footer></{tag}>"
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a\t\n b &amp;&lt;c&#233;&#x1F600; <i>d</i>e<p><b>f<br>g<p>1 < 2",
            "a b &<cé😀 de|f|g|1 < 2",
        ),
        (
            '<p title="a>b">see <a href="/x">this</a> page<!-- <p>no</p> --></p></div></b>',
            "see this page",
        ),
        ("just text", "just text"),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        (
            "<div>A notice of far more words than the text</div><article><h1>Hi</h1><p>Ho</article>",
            "Hi|Ho",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<div><p>one text</p></div><div><p>two text</p></div>", "one text|two text"),
        pytest.param("<p>&#" + "9" * 5000 + ";", "\ufffd", id="endless reference"),
    ],
)
def test_handles_block_elements_entities_and_malformed_markup(markup, text):
    assert main_text(markup, "|") == text


@pytest.mark.parametrize(
    "junk", ["<div>", "<b>", "</p>", "<a ", '<a b="', "<!--", "<", "<li><b>", "&a"]
)
def test_parses_pathological_markup_in_linear_time_without_stack_overflow(junk):
    assert main_text("<p>text</p>" + junk * 50_000).startswith("text")


def make_interview_html(lead):
    answers = "".join(
        f"<div class=qa><b>Kim</b><p>{paragraph}</p></div>" for paragraph in PARAGRAPHS
    )
    return f"<div><h1>Title</h1><p>{lead}</p></div><div>{answers}</div>"


def make_sections_html(attribute):
    names = ["social-history", "related-work", "market-share", "cookie-recipes"]
    return "".join(
        f'<section {attribute}="{name}"><p>{text}</section>'
        for name, text in zip(names, PARAGRAPHS)
    )


@pytest.mark.parametrize(
    "frame",
    ["{}", f"<header>Site</header><nav>{LINKS}</nav>{{}}<footer>Imprint</footer>"],
)
@pytest.mark.parametrize(
    "story",
    [
        *(
            f"<article><h1>Title</h1>{make_sections_html(attribute)}</article>"
            for attribute in ("id", "class")
        ),
        f'<main><article><h1>Title</h1><div class="elementor-widget-container">{BODY}</div></article></main>',
        f'<div class="widget Blog"><h3>Title</h3>{BODY}</div>',
        f'<div class="post share-enabled"><h3>Title</h3>{BODY}</div>',
        f"<main><header><h1>Title</h1></header>{BODY}</main>",
        f"<main><header><h1>Title</h1><p>Lead</p></header><div>{BODY}</div></main>",
        f"<article><header><h1>Title</h1><p>Lead</header><section><header><h2>Part</h2></header>{BODY}</article>",
        *(
            f"<{tag}>{make_interview_html('x' * size)}</{tag}>"
            for tag in ("article", "div")
            for size in (1, 39, 40, 400)
        ),
    ],
    ids=lambda story: str(len(story)),
)
def test_keeps_full_article_regardless_of_attributes_headers_or_lead_length(
    frame, story
):
    assert main_text(frame.format(story)).split("\n") == re.findall(">([^<]+)", story)


@pytest.mark.parametrize(
    "name", ["related-posts", "social_share", "ad-slot", "commentList", "promo-summer"]
)
def test_excludes_boilerplate_classes_inside_article(name):
    page = f'<article><h1>Title</h1>{BODY}<div class="{name}">Only today, and only for you, at half the price</div>'
    assert main_text(page).split("\n") == ["Title", *PARAGRAPHS]


def random_tree(rng, depth):
    if not depth or rng.random() < 0.25:
        return rng.choice(["p", "p", "a"]), random_text(rng, rng.randint(1, 60))
    return "div", [random_tree(rng, depth - 1) for _ in range(rng.randint(1, 4))]


def render_html(tag, content):
    inner_html = (
        content
        if isinstance(content, str)
        else "".join(render_html(*child) for child in content)
    )
    return f"<{tag}{' href=x' * (tag == 'a')}>{inner_html}</{tag}>"


def flatten_tree(node):
    return [
        node,
        *(
            descendant
            for child in node[1]
            if not isinstance(child, str)
            for descendant in flatten_tree(child)
        ),
    ]


def brute_force_main_content_index(body):
    """Return the document-order index of the first element with the largest sum of child densities."""

    def count_chars(node, tags="pa"):
        return sum(len(content) for tag, content in flatten_tree(node) if tag in tags)

    def compute_density(node):
        descendant_tags = [tag for tag, _ in flatten_tree(node)[1:]]
        link_ratio = count_chars(body, "a") / count_chars(body)
        return composite_density(
            count_chars(node),
            len(descendant_tags),
            count_chars(node, "a"),
            descendant_tags.count("a"),
            link_ratio,
        )

    density_sums = [
        0 if isinstance(content, str) else sum(map(compute_density, content))
        for _, content in flatten_tree(body)
    ]
    return density_sums.index(max(density_sums))


def test_best_subtree_matches_brute_force_and_breaks_ties_by_document_order():
    rng = random.Random(12)
    for _ in range(150):
        body = "body", [random_tree(rng, 3) for _ in range(2)] * rng.randint(1, 2)
        page = Page(render_html(*body))
        assert extraction._find_best_subtrees(
            page.elements, extraction._compute_subtree_stats(page)
        )[0] == brute_force_main_content_index(body)


def test_links_and_tags_lower_the_density():
    baseline_density = composite_density(500, 5, 0, 0, 0.2)
    assert (
        baseline_density
        > composite_density(500, 5, 250, 2, 0.2)
        > composite_density(500, 5, 500, 5, 0.2)
        == 0
    )
    assert baseline_density > composite_density(500, 50, 0, 0, 0.2)


def test_handles_edge_case_rows_and_long_pages(spark):
    text = make_long_text()
    pages_df = documents(
        spark, [None, "", f"<p>{text}", (3, "<p>a"), (3, "<p>a")]
    ).selectExpr("*", "text AS html")
    rows = collect_sorted(extract_main_text(with_clashing_columns(pages_df)))
    assert [row.text for row in rows] == ["", "", text, "a", "a"]
    assert_passed_through(rows[0])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
