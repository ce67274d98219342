"""Test main-text extraction on synthetic sites."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.extraction import extract_main_text
from playtally.llm.templates import Shape, TemplateNode, match_trees
from playtally.llm.wrappers import extract_articles
from tests.llm.support import prose, with_extra_columns
from tests.support import rows_of, make_df_from_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
LEGAL_NOTICE = "All of this is made up and none of it is legal advice. " * 12
HTML_FRAGMENTS = (
    "<p>|</p>|<div>|</div>|<td>|<li>|<h1>|<nav>|<article>|</article>|<main>|<a href>|</a>|<svg>|"
    "<script>|<header>|<!--|<![|<|&#x110000;|&#|text| words"
).split("|")

LAYOUTS = {
    "semantic": """<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style>
        <script>var x="</p>{other}"</script></head><body><header><h1>Site</h1></header>
        <nav>{menu}</nav><div class="cookie-notice">{other}</div><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{other}</aside><div class=ad>{other}</div>
        <form><label>{other}</label></form><footer>{other}</footer></article>
        <section id="comments">{comments}</section></main><footer>{legal}</footer>""",
    "nameless boxes": """<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{body}
        <div>Tell your friends about us</div></div><div>{comments}</div><div>{legal}</div>""",
    "generated classes": """<div class="x1"><div class="qa">{menu}</div><div class="zk">
        <h1 class="t">{title}</h1><div class="wb">{body}<p>Thanks for reading.</p></div>
        <div class="rr">{comments}</div></div><div class="fo">{other}</div></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{other}
        <tr><td>{legal}</table>""",
    "rotating box": """<header><h1>Site</h1></header><div class="a"><header><h1>{title}</h1>
        {other}</header>{body}<div class="b">{offer}</div></div><div class="c">{comments}</div>""",
    "sections": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1>{sections}
        <div class="c">{comments}</div></div>""",
    "one big form": """<form><div class="with-sidebar"><div class="sidebar">{other}</div>
        <div><h1>{title}</h1>{body}</div></div></form>""",
}


def make_page(rng, layout, paragraphs=None):
    """Return a page's HTML and expected main text. All content except the notices is random."""
    title = prose(rng, 4)
    if paragraphs is None:
        paragraphs = [prose(rng, rng.randint(15, 40)) for _ in range(rng.randint(2, 6))]
    comments = [
        prose(rng, rng.choice([5, 10, 20, 90])) for _ in range(rng.randint(0, 3))
    ]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f'<a href="/">{prose(rng, 2)}</a> ' for _ in range(rng.randint(2, 9))
        ),
        comments="".join(
            f"<div><b>{prose(rng, 1)}</b><p>{text}</p></div>" for text in comments
        ),
        sections="".join(
            f"<section><p>{paragraph}</section>" for paragraph in paragraphs
        ),
        offer=rng.choice(["Buy one now", "Two for one", "Last chance"]),
        other=prose(rng, 8),
        legal=LEGAL_NOTICE,
    )
    return html, "\n".join([title, *paragraphs])


@cache
def most_pairs(left: tuple, right: tuple) -> int:
    """Return the brute-force simple tree matching score of two ``(label, children)`` sequences."""
    if not left or not right:
        return 0
    match_score = (
        1 + most_pairs(left[0][1], right[0][1]) if left[0][0] == right[0][0] else 0
    )
    skip_score = max(most_pairs(left[1:], right), most_pairs(left, right[1:]))
    return max(skip_score, match_score + most_pairs(left[1:], right[1:]))


def as_shape(node):
    return Shape(node[0], tuple(map(as_shape, node[1])))


def as_slot(node):
    template_node = TemplateNode(node[0])
    template_node.children = list(map(as_slot, node[1]))
    return template_node


def test_tree_matching_score_equals_brute_force():
    rng = random.Random(1)

    def make_tree(depth):
        return rng.choice("ab"), tuple(
            make_tree(depth - 1) for _ in range(rng.randint(0, depth))
        )

    for _ in range(200):
        left, right = make_tree(4), make_tree(4)
        assert match_trees(as_slot(left), as_shape(right), {})[0] == most_pairs(
            (left,), (right,)
        )


@pytest.mark.parametrize("before, after", [(120, 120), (120, 0), (0, 120), (33, 33)])
def test_tree_matching_aligns_siblings_at_any_offset(before, after):
    common = tuple((f"box{n}", ()) for n in range(150))
    left = ("body", (("a", ()),) * before + common)
    right = ("body", common + (("b", ()),) * after)
    assert match_trees(as_slot(left), as_shape(right), {})[1] == {
        n: n + before for n in range(150)
    }
    assert match_trees(as_slot(right), as_shape(left), {})[1] == {
        n + before: n for n in range(150)
    }


def test_alignment_band_widens_until_matching_is_optimal(monkeypatch):
    monkeypatch.setattr("playtally.llm.templates._BAND", 1)
    rng = random.Random(6)

    def make_forest(max_trees):
        return tuple(
            (rng.choice("abcd"), make_forest(max_trees // 5))
            for _ in range(rng.randint(0, max_trees))
        )

    for _ in range(300):
        left = ("body", make_forest(20))
        right = ("body", make_forest(20))
        assert match_trees(as_slot(left), as_shape(right), {})[0] == most_pairs(
            (left,), (right,)
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout):
    rng = random.Random(2)
    html_pages, articles = zip(*[make_page(rng, layout) for _ in range(20)])
    assert extract_articles(html_pages) == list(articles)


def test_detecting_static_template_text_requires_multiple_pages():
    rng = random.Random(3)
    pages = [make_page(rng, "table", [prose(rng, 30)]) for _ in range(2)]
    assert LEGAL_NOTICE.strip() in extract_articles([pages[0][0]])[0]
    assert extract_articles([html for html, _ in pages]) == [
        article for _, article in pages
    ]


def test_preserves_duplicate_articles_and_shared_paragraphs():
    rng = random.Random(4)
    shared_paragraphs = [prose(rng, 40) for _ in range(3)]
    versions = [make_page(rng, "semantic", shared_paragraphs) for _ in range(8)]
    quoting_pages = [
        make_page(rng, "semantic", [prose(rng, 30), *shared_paragraphs[: n % 2]])
        for n in range(8)
    ]
    for pages in (versions[:1] * 8, versions, quoting_pages):
        assert extract_articles([html for html, _ in pages]) == [
            article for _, article in pages
        ]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp; b&nbsp;&#233;\n\t<b>c</b>d <p>e<br>f", "a & b é cd\ne\nf"),
        (
            "<article>a<ul><li>b<li><a href=x>c</a> and d</ul>e<!-- f -->",
            "a\nb\nc and d\ne",
        ),
        ("<p>a <span class=ad>b <span>c</span></span>d<i hidden>e</i></p>", "a d"),
        ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        ("plain &lt;text&gt; <![if x]>here</b></div>", "plain <text> here"),
        ("<nav>menu</nav><footer>imprint</footer><script>code", ""),
        ("<title>a<b</title><p>&#" + "9" * 5000 + '; cut <a href="x', "\ufffd cut"),
    ],
    ids=[
        "spaces",
        "lists",
        "inline furniture",
        "depth",
        "stray markup",
        "no article",
        "broken",
    ],
)
def test_converts_html_to_text_lines(html, text):
    assert extract_articles([html]) == [text]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=5))
def test_malformed_html_does_not_raise(html_pages):
    assert len(extract_articles(html_pages)) == len(html_pages)


def test_learns_wrapper_per_host_regardless_of_page_count(spark):
    rng = random.Random(5)
    hosts = ["nameless boxes"] * 150 + ["table", "generated classes"] * 12
    pages = [
        (f"https://{host[:4]}.example/{n}", *make_page(rng, host))
        for n, host in enumerate(hosts)
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    extracted_df = extract_main_text(
        make_df_from_tuples(spark, rows, PAGE_SCHEMA).repartition(3), cohort_pages=30
    )
    assert rows_of(extracted_df) == [
        (n, url, text) for n, (url, _, text) in enumerate(pages)
    ]


def test_handles_edge_case_pages_and_empty_input(spark):
    paragraphs = [f"paragraph {n}" for n in range(20_000)]
    rows = [
        (1, None, None),
        (2, "no host", ""),
        *[(3, "http://a.example", "<p>twice")] * 2,
        (None, "http://b.example", "".join(f"<p>{text}" for text in paragraphs)),
    ]
    extracted_df = extract_main_text(
        with_extra_columns(
            make_df_from_tuples(spark, rows, PAGE_SCHEMA), "host lane text"
        )
    )
    assert [row[2] for row in rows_of(extracted_df)] == [
        "",
        "",
        "twice",
        "twice",
        "\n".join(paragraphs),
    ]
    assert (
        extract_main_text(make_df_from_tuples(spark, [], PAGE_SCHEMA)).collect() == []
    )
