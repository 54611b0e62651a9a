import html
import math
import random
import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.main_text import (
    composite_text_density,
    extract_main_text,
    main_text,
)
from tests.llm.corpus import make_documents_df, collect_sorted, prose
from tests.support import load

ONE, TWO, THREE, OTHER = (prose(seed) for seed in range(4))
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(8)) + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO}"
COMMENT_HTML = f'<div><a href="/reader">A reader</a><p>{OTHER}</p></div>'
BLURB = prose(4, 20)
WRAPPERS = [
    "form",
    *(f'div class="{name}"' for name in ("page-with-sidebar", "post comments-open")),
]
WRAPPERS += ['div class="content-sidebar-wrap"']

LAYOUTS = {
    "nothing_named": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>Buy now</div></div><div>© Owner</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/a>About</a> <a href=/b>Jobs</a></table>",
    "title_beside_body": f"{LINKS_HTML}<div><h1>Title</h1><div><p>{ONE}<p>Short.<p>{TWO}</div>{LINKS_HTML}</div>",
    "two_parts": f"{LINKS_HTML}<div><h1>Title</h1><p>{ONE}<p>Short.</div>{LINKS_HTML}<div><p>{TWO}</div>",
    "menu_inside": f"<div>{ARTICLE_HTML}{LINKS_HTML}</div>",
    "long_comments": f'<div>{ARTICLE_HTML}</div><div id="readerComments">{f"<p>{OTHER}" * 30}</div>',
    "named_furniture": f"""<header><h1>Site</h1></header><div class="cookie-notice">{OTHER}</div><main><article>{ARTICLE_HTML}
        <div class=ad>{OTHER}</div><form><label>Name</label></form><p hidden>no</p><footer>Tags</footer></article>
        <section><article class="comment"><p>{THREE}</article></section></main><aside>{OTHER * 5}</aside>""",
    "wrapped_in_a_form": f'<form><div class="sidebar-left"><article class="tag-cookies">{ARTICLE_HTML}</article></div></form>',
    "article_header": f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>Short.<p>{TWO}</div></article><p>Bye",
    "unnamed_comments": f"<div>{ARTICLE_HTML}</div><div><h3>Have your say</h3><div>{COMMENT_HTML * 30}</div></div>",
    "unnamed_comments_inside": f"<article>{ARTICLE_HTML}<section>{COMMENT_HTML * 2}</section></article>",
    **{
        f"lone_comment_{size}_{position}": template.format(
            ARTICLE_HTML, COMMENT_HTML.replace(OTHER, prose(5, size))
        )
        for size in (9, 5000)
        for position, template in (
            ("after", "<div>{}</div><div>{}</div>"),
            ("inside", "<article>{}{}</article>"),
        )
    },
    "comments_under_a_lower_title": f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{COMMENT_HTML * 30}</div>",
    **{
        f"wrapped_in_{name}_{title}": f"{LINKS_HTML}<{name}><div>{ARTICLE_HTML.replace('h1', title)}</div></{name[:4]}><p>© Owner"
        for name in WRAPPERS
        for title in ("h1", "h2", "p")
    },
    "mentioned_furniture": f"<div>{ARTICLE_HTML}<div class=dfp-ad>Buy</div></div><div class=acme-comments><p>{OTHER}</div>",
    "dated_comment": f"<div>{ARTICLE_HTML}</div><div><div><span>Bo</span> wrote on 3 May 2020:<p>{OTHER * 9}</div></div>",
    "announced_comments": f"<div>{ARTICLE_HTML}</div><div><h3>2 responses</h3><p>{OTHER * 5}<p>{OTHER * 5}</div>",
    "more_text_around_the_article": f"<form><p>{OTHER * 9}</form><article>{ARTICLE_HTML}</article><div><p>{OTHER * 9}</div>",
    "unnamed_notice": f"<div><p>{BLURB}</p></div><div>{ARTICLE_HTML}</div>",
    "unnamed_sidebar_and_footer": f"<div>{ARTICLE_HTML}</div><div><p>{BLURB}</p>{LINKS_HTML}</div><div><p>© {BLURB}</div>",
    "unnamed_advert": f"<div><h1>Title</h1><div><p>{ONE}<p>Short.</div><div><a href=/ad>Buy</a></div><p>{TWO}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>let a = "</p><p>no";</script></head>'
    assert main_text(f"{head}<body><!-- <p>no -->{LAYOUTS[layout]}") == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Interview</h1><p>{BLURB}<div><div><b>Host</b><p>{ONE}</div><div><b>Guest</b><p>{TWO}</div></div>",
        f"<h1>Forum</h1><div><div><a href=/a>Ann</a><p>{ONE}</div><div><a href=/b>Bo</a><p>{TWO}</div></div>",
        f"<div><p>{ONE}<p>{TWO}</div><div><h1>About this site</h1><p>{BLURB}</div>",
        f"<div><h1>Site</h1><p>{BLURB}</div><div>{LINKS_HTML}<div><p>{ONE}<p>{TWO}</div></div>",
    ],
    ids=["interview", "forum", "late_heading", "site_name_as_heading"],
)
def test_keeps_content_that_resembles_boilerplate(page):
    assert ONE in main_text(page) and TWO in main_text(page)


@pytest.mark.parametrize(
    "part",
    [
        f'<section id="related-work"><h2>Related work</h2><p>{THREE}</section>',
        '<section id="market-share"><p>Half of it.</section>',
        '<p>It closed at <span class="share-price">12.50</span> today.',
        f"<div>{f'<div><time>09:15</time><p>{BLURB}</div>' * 3}</div>",
        f"<ul><li><a href=/paper>A paper</a><p>{BLURB}</ul><blockquote><cite>Ann</cite><p>{BLURB}</blockquote>",
    ],
    ids=["related_work", "market_share", "inline", "timestamped_entries", "sources"],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_sections_with_boilerplate_like_names_or_timestamps(part, tag):
    page = f"{LINKS_HTML}<{tag}>{ARTICLE_HTML}{part}</{tag}><footer>{BLURB}</footer>"
    assert main_text(page) == extract_declared_article_text(
        f"<article>{ARTICLE_HTML}{part}</article>"
    )


def reference_density_selection(body: tuple) -> list[str]:
    """Select words by text density from a tree of (tag, children) and text nodes with no headings, ids or classes."""

    def get_counts(node: tuple | str) -> list[int]:
        if isinstance(node, str):
            return [len(node), 0, 0, 0]
        chars, link_chars, tags, link_tags = map(sum, zip(*map(get_counts, node[1])))
        child_tags = [child[0] for child in node[1] if isinstance(child, tuple)]
        return [
            chars,
            chars if node[0] == "a" else link_chars,
            tags + len(child_tags),
            link_tags + child_tags.count("a"),
        ]

    def density(node: tuple | str) -> float:
        return composite_text_density(*get_counts(node), link_ratio)

    def density_sum(node: tuple) -> float:
        return sum(map(density, node[1]))

    def find_densest(node: tuple) -> tuple:
        return max(
            [*(find_densest(child) for child in node[1] if child[0] == "div"), node],
            key=density_sum,
        )

    def find_path_to_best(node: tuple) -> list[tuple]:
        child_paths = [
            path
            for child in node[1]
            if child[0] == "div" and (path := find_path_to_best(child))
        ]
        return (
            [node] if node is best else [node, *child_paths[0]] if child_paths else []
        )

    def select_content_nodes(node: tuple) -> list[tuple]:
        if density(node) < threshold or node[0] != "div":
            return []
        densest = find_densest(node)
        has_paragraph = lambda element: any(child[0] == "p" for child in element[1])
        is_content = density_sum(densest) >= density_sum(best) / 4 and has_paragraph(
            densest
        ) >= has_paragraph(best)
        lead_nodes = node[1][: node[1].index(best)] if best in node[1] else []
        lead_nodes = [
            child
            for child in lead_nodes
            if child[0] == "p" and density(child) >= threshold
        ]
        return (
            [densest] * is_content
            + lead_nodes
            + [element for child in node[1] for element in select_content_nodes(child)]
        )

    def collect_words(node: tuple | str, is_selected: bool) -> list[str]:
        if isinstance(node, str):
            return [node] * is_selected
        (chars, link_chars, _, link_tags), is_selected = (
            get_counts(node),
            is_selected or node in content_nodes,
        )
        is_link_block = node[0] == "div" and (
            link_chars == chars or link_tags > 1 and link_chars >= 0.7 * chars
        )
        is_dropped = is_selected and is_link_block and density(node) < threshold
        return (
            []
            if is_dropped
            else [
                word for child in node[1] for word in collect_words(child, is_selected)
            ]
        )

    link_ratio = get_counts(body)[1] / get_counts(body)[0]
    best = find_densest(body)
    threshold = min(map(density, find_path_to_best(body)))
    content_nodes = select_content_nodes(body)
    return collect_words(body, False) if link_ratio < 1 else []


def test_selection_matches_recursive_reference_on_random_trees():
    rng = random.Random(0)

    def make_tree(depth: int) -> tuple:
        if depth < 3 and (not depth or rng.random() < 0.5):
            return "div", [make_tree(depth + 1) for _ in range(rng.randint(1, 4))]
        return rng.choice("ap"), [f"{rng.random()}{'x' * rng.choice([0, 30, 400])}"]

    def render_html(node: tuple | str) -> str:
        return (
            f" {node} "
            if isinstance(node, str)
            else f"<{node[0]} href>{''.join(map(render_html, node[1]))}</{node[0]}>"
        )

    for body in (make_tree(0) for _ in range(500)):
        assert main_text(
            "".join(map(render_html, body[1]))
        ).split() == reference_density_selection(body)


def test_random_tag_soup_yields_subsequence_of_input_words():
    rng = random.Random(0)
    tags = ["div", "p", "h1", "h2", "a href=x", "b", "article", "nav", "ul", "li", "td"]
    for _ in range(2000):
        words = [
            f"{i:03d}{'x' * rng.choice([0, 80])}" for i in range(rng.randrange(40))
        ]
        page = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}> {word * rng.randrange(2)} "
            for word in words
        )
        actual = main_text(page).split()
        assert actual == sorted(set(actual) & set(words))


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a<b>b</b>c <a href='x>y'>d</a>\n\te<br>f<p>g", "abc d e f g"),
        (
            "<p>&lt;b&gt; &amp;amp; &eacute;&#x1F600;&#0000000065; 1 < 2",
            "<b> &amp; é😀A 1 < 2",
        ),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href=", "cut off"),
        ("</div></p><![x[ y]]><p>&#" + "9" * 5000 + ";", "\ufffd"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(6),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert main_text(page) == text


def test_density_matches_published_formula():
    expected = (
        200
        / 5
        * math.log(200 / 20 * 5 / 2)
        / math.log(math.log(200 / 180 * 20 + 0.3 * 200 + math.e))
    )
    assert composite_text_density(200, 20, 5, 2, 0.3) == pytest.approx(expected)


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    pages = [
        None,
        "",
        ARTICLE_HTML,
        ARTICLE_HTML,
        "<div>" * 30_000 + "deep",
        "<a " * 100_000,
        f"<p>{ONE}" * 5000,
    ]
    result_df = extract_main_text(
        make_documents_df(spark, pages).selectExpr(
            "doc_id", "text AS html", "1 AS text"
        )
    )
    expected = ["", "", ARTICLE_TEXT, ARTICLE_TEXT, "deep", "", " ".join([ONE] * 5000)]
    assert [row["text"] for row in collect_sorted(result_df)] == expected


def extract_declared_article_text(page: str | None) -> str:
    article = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_job_extracts_every_sample_article(spark, data_dir):
    expected = {
        page["page_id"]: extract_declared_article_text(page["html"])
        for page in load(data_dir, "pages")
    }
    assert {
        row["page_id"]: row["text"]
        for row in collect_sorted(jobs.page_texts(spark, data_dir), "page_id")
    } == expected


def test_density_alone_extracts_most_sample_articles(data_dir):
    pages = [page["html"] for page in load(data_dir, "pages") if page["html"]]
    div_pages = [
        re.sub(r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(div_page) == extract_declared_article_text(page)
        for div_page, page in zip(div_pages, pages)
    ) > 0.95 * len(pages)
