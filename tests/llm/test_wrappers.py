"""Tests for HTML parsing and wrapper induction. All pages defined here are synthetic."""

import html
import random
import re
from functools import cache

import pytest

from marketlake.llm import queries
from marketlake.llm.dom import parse_page
from marketlake.llm.layouts import UNMATCHED, Layout
from marketlake.llm.wrappers import (
    apply_wrappers,
    extract_main_text,
    induce_wrappers,
    parse_pages,
)
from tests.llm.support import (
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, table, collect_sorted_values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def pages(spark, rows):
    return with_conflicting_columns(table(spark, PAGES_SCHEMA, *rows).repartition(3))


def make_page_without_markup_hints(seed):
    """Return HTML with no semantic hints about its main content, and the expected article text."""
    lengths = [1, 1] if seed == 11 else [5, *[40] * (1 + seed % 3)]
    blocks = [
        generate_text(f"{seed} {index}", length) for index, length in enumerate(lengths)
    ]
    tags = random.Random(seed).choices(["p", "p", "h2", "blockquote"], k=len(blocks))
    body_html = "".join(
        f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks[1:])
    )
    comments_html = "".join(
        f"<div class=k><p>{generate_text(-seed - n, 9)}</p></div>"
        for n in range(seed % 4)
    )
    return (
        f"<div class=q>{generate_text('welcome', 300)}</div>"
        + f"<div class=z>{generate_text(f'offer {seed}', 8)}</div>" * (seed % 2)
        + f"<div class=w><h1>{blocks[0]}</h1>{body_html}<p>Tell a friend about us.</p></div>"
        + f"<div class=r>{comments_html}</div><div class=t>Page {seed} of many</div>"
    ), " ".join(blocks)


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>a <b>b</B>c<br>d<p>e &amp;amp; &lt;p&gt;&#233;&#x41;",
            ["a bc", "d", "e &amp; <p>éA"],
        ),
        ("<p> a\n\t b&nbsp; </p><p> </p>c < d </i></div>", ["a b", "c < d"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            '<p title="a > b" class=x>a<img alt=">">b<svg/>c<svg><text>no</text></svg>',
            ["abc"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f",
            [*"abcdef"],
        ),
        (
            "<nav>a</nav><p hidden>b<div id=adBox>c</div><p class=shadow>d<form>e</form>",
            ["d"],
        ),
        ("<p>a <span class=ad>b <span>c</span> d</span> e", ["a", "e"]),
        (
            "<form class=has-sidebar><h1>a</h1><p>long text</p><aside>b</aside>",
            ["a", "long text"],
        ),
        (
            "<article><header><h1>a</h1>b</header><p>long text<article>c",
            ["a", "long text"],
        ),
        ("<div>" * 5_000 + "deep", ["deep"]),
        (f"a &#{'9' * 5_000}; <p class='open", ["a �"]),
        ("a<!-- open <p>b", ["a"]),
        (
            "<div class=with-menu><h1>a</h1><h2 id=social>b</h2></div><nav>long menu",
            ["a", "b"],
        ),
        ("<span>" * 50_000 + "<li>a</li>" * 50_000, ["a"] * 50_000),
    ],
    ids=range(14),
)
def test_parses_html_like_a_browser_and_flags_boilerplate(markup, texts):
    assert [
        block.text for block in parse_page(markup)[1] if not block.furniture
    ] == texts


def test_layout_of_random_malformed_html_aligns_with_itself():
    rng = random.Random(10)
    tags = "div p li ul td tr table b a nav article h1 header form button script br".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        *"x<>&'\"=",
        "<!--",
        "-->",
    ]
    for _ in range(1_000):
        lines, blocks = parse_page("".join(rng.choices(fragments, k=60)))
        layout = Layout(lines)
        assert layout.align(layout) == list(range(len(layout.tags)))
        assert all(block.node < len(layout.tags) for block in blocks)


@pytest.mark.parametrize("seed", range(20))
def test_tree_alignment_finds_maximum_weight_matching(seed):
    rng = random.Random(seed)
    fragments = [
        "<div>",
        "<div class=x>",
        "<ul>",
        "</div>",
        "</div>",
        "</ul>",
        "<p></p>",
    ]
    layout_a, layout_b = (
        Layout(parse_page("".join(rng.choices(fragments, k=25)))[0]) for _ in range(2)
    )

    def score_pair(a, b):
        return 1 + (layout_a.labels[a] == layout_b.labels[b])

    @cache
    def compute_max_score(left, right):
        if not left or not right:
            return 0
        a = left[0]
        b = right[0]
        scores = [
            compute_max_score(left[1:], right),
            compute_max_score(left, right[1:]),
        ]
        if layout_a.tags[a] == layout_b.tags[b]:
            children_score = compute_max_score(
                tuple(layout_a.children[a]), tuple(layout_b.children[b])
            )
            scores.append(
                score_pair(a, b)
                + children_score
                + compute_max_score(left[1:], right[1:])
            )
        return max(scores)

    pairs = [(a, b) for a, b in enumerate(layout_a.align(layout_b)) if b != UNMATCHED]
    assert sum(score_pair(a, b) for a, b in pairs) == compute_max_score((0,), (0,))
    assert all(
        (layout_a.parents[a], layout_b.parents[b]) in pairs for a, b in pairs[1:]
    )


def test_wrappers_extract_articles_from_seen_and_unseen_pages_without_markup_hints(
    spark,
):
    rows = [
        (seed, f"https://News.example/{seed}", make_page_without_markup_hints(seed)[0])
        for seed in range(14)
    ]
    training_df = parse_pages(pages(spark, [*rows[:10], *[rows[0]] * 40]))
    extracted_df = apply_wrappers(
        parse_pages(pages(spark, rows)), induce_wrappers(training_df)
    )
    assert rows_of(extracted_df, "page_id", "text") == [
        (n, make_page_without_markup_hints(n)[1]) for n in range(14)
    ]


def test_extracts_main_text_from_common_site_layouts(spark):
    templates = [
        """<header><h1>Site</h1></header><main><article><h1>{0}</h1><p>{1}
        <div class=ad>{noise}</div><p>{2}</article><aside><article><p>{noise}</article></aside>""",
        """<table><tr><td><ul><li><a href=/>{noise}</a></ul><td><h1>{0}</h1><p>{1}<p>{2}
        <td><h3>More</h3><p>{noise}</table>""",
        "<div>{noise}</div><div><h1>{0}</h1><p>{1}<p>{2}</div><div><p>{noise}<p>{noise} too</div>",
        """<div id=top><h1>{0}</h1></div><div id=story><section><p>{1}</section><img src=x>
        <section><ul><li>{2}</ul></section></div><div id=end><a href=/>{noise}</a></div>""",
        "<div class=text><h1>{0}</h1>{1}<br><br>{2}</div><form><p>{noise}</form>",
    ]
    rows, expected = [], []
    for page_id in range(5 * len(templates)):
        blocks = [
            generate_text(f"{page_id} {index}", length)
            for index, length in enumerate((4, 40, 40))
        ]
        markup = templates[page_id // 5].format(
            *blocks, noise=generate_text(-page_id, 50)
        )
        rows.append((page_id, f"http://site{page_id // 5}.example/{page_id}", markup))
        expected.append((page_id, " ".join(blocks)))
    assert rows_of(extract_main_text(pages(spark, rows)), "page_id", "text") == expected


def test_handles_singleton_duplicate_and_edge_case_pages(spark):
    article_text = generate_text("story")
    long_text = generate_text("long", 50_000)
    page_html = f"<nav>Home</nav><article><p>{article_text}</article><div class=comments>Nice</div>"
    cases = [
        (1, None, page_html, article_text),
        (
            2,
            "not a url",
            f"<div><a href=/>Home</a></div><div><p>{long_text}</div>",
            long_text,
        ),
        (3, "http://copies.example/a", page_html, article_text),
        (3, "http://copies.example/a", page_html, article_text),
        (
            None,
            "http://copies.example:80/b",
            page_html + "<footer>b</footer>",
            article_text,
        ),
        (
            4,
            "http://two.example/a",
            "<article><p>Shared.<p>One.</article>",
            "Shared. One.",
        ),
        (
            5,
            "http://two.example/b",
            "<article><p>Shared.<p>Two.</article>",
            "Shared. Two.",
        ),
        (
            6,
            "http://two.example/c",
            "<table><tr><td>Another layout.</table>",
            "Another layout.",
        ),
        (7, "http://two.example/d", "<nav>Only a menu</nav>", ""),
        (8, "http://two.example/e", None, ""),
        (9, "", "", ""),
        (10, "//plain.example", "No tags at all", "No tags at all"),
    ]
    extracted_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert rows_of(extracted_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_values(extract_main_text(pages(spark, [])), "text") == []


def test_main_text_query_extracts_every_article(spark, market):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = sorted(map(build_expected_row, read_sample_rows(market, "pages")))
    assert rows_of(queries.main_text(spark, market.folder)) == expected
