"""Tests for main-content extraction from HTML. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.html_extraction import extract_main_text
from offerlens.llm.html_tree import parse_page
from offerlens.llm.wrappers import (
    _merge_layout,
    _build_slot_tree,
    extract_main_blocks,
    tree_match_size,
)
from offerlens.session import create_report_df
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset


def extract_main_texts(*pages):
    return extract_main_blocks([parse_page(html) for html in pages])


def make_article(number):
    return [
        f"Headline {number}",
        *(generate_text(10 * number + k, 30) for k in range(2 + number % 3)),
    ]


def unmarked_page(number, slogan="The best stories, every day"):
    """Build a page whose boilerplate has no tag or class hints, so only tree alignment detects it."""
    headline, *paragraphs = make_article(number)
    offer = "<table><tr><td>Half price this week</td></tr></table>" * (number % 4 > 0)
    return (
        f"<div>{slogan}</div>{offer}<div><a href='/{number}'>Section {number}</a></div>"
        f"<div><h1>{headline}</h1><div>Listen to this story</div>"
        + "".join(f"<p>{text}</p>" for text in paragraphs)
        + f"<div>Printed on recycled pixels</div></div><div>Buy thing {number}</div>"
    )


def test_removes_template_nodes_and_keeps_varying_content():
    assert extract_main_texts(*map(unmarked_page, range(8))) == [
        make_article(number) for number in range(8)
    ]


@pytest.mark.parametrize("long_page", [0, 3, 7])
@pytest.mark.parametrize("signed", [False, True])
def test_removes_trailing_boilerplate_from_long_and_short_pages(long_page, signed):
    def generate_blocks(number):
        yield "h1", f"Headline {number}"
        for k in range(20 if number == long_page else 2):
            yield from [
                ("h2", f"Section {number}.{k}"),
                ("p", generate_text(100 * number + k, 20)),
            ]
        yield "div", "Printed on recycled pixels"
        if signed:
            yield ("address", "pre")[number % 2], f"Author {number}"

    pages = (
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in generate_blocks(n))
        for n in range(8)
    )
    expected = [
        [text for tag, text in generate_blocks(n) if tag != "div"] for n in range(8)
    ]
    assert extract_main_texts(*map("<article>{}</article>".format, pages)) == expected


def reference_match_size(first, second):
    if first.tag != second.tag or (
        first.names != second.names and not first.names & second.names
    ):
        return 0
    row = [0] * (len(second.children) + 1)
    for left in first.children:
        prev_row, row = row, [0]
        for j, right in enumerate(second.children):
            row.append(
                max(
                    row[j],
                    prev_row[j + 1],
                    prev_row[j] + reference_match_size(left, right),
                )
            )
    return 1 + row[-1]


SIBLING_ELEMENTS = [
    f"<{tag} class='{class_names}'>{inner_html}</{tag}>"
    for tag in ("div", "section")
    for class_names in ("", "a", "b", "a b")
    for inner_html in ("x", "<p>x</p>", "<h2>x</h2><p>x</p>", "<p>x</p><h2>x</h2>x")
]


@settings(max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(SIBLING_ELEMENTS), min_size=35), min_size=3, max_size=3
    )
)
def test_tree_match_is_optimal_for_long_sibling_lists(pages):
    wrapper, *layouts = (
        _build_slot_tree(parse_page("".join(page)), n) for n, page in enumerate(pages)
    )
    for layout in layouts:
        assert tree_match_size(wrapper, layout, {}) == reference_match_size(
            wrapper, layout
        )
        _merge_layout(wrapper, layout, {})


def test_prefers_short_article_over_many_unmarked_comments():
    comments = "".join(
        f"<div class=k2><p>{generate_text(k, 20)}</p></div>" for k in range(9)
    )
    page = f"<div class=k0><h1>Title</h1><p>{generate_text(99, 40)}</p></div><div class=k1>{comments}</div>"
    assert extract_main_texts(page) == [["Title", generate_text(99, 40)]]


@pytest.mark.parametrize("first_words", [30, 300])
@pytest.mark.parametrize("opening", ["<div><h1>Title</h1>", "<h1>Title</h1><div>"])
@pytest.mark.parametrize(
    "box",
    ["<div>{}</div>", "<div class=more>{}</div>", "<div><div>{}</div></div>", "{}"],
)
def test_extracts_full_article_split_across_containers(first_words, opening, box):
    first, *rest = (
        generate_text(1, first_words),
        generate_text(2, 20),
        generate_text(3, 20),
    )
    page = f"{opening}<p>{first}</p></div>" + "".join(
        box.format(f"<p>{p}</p>") for p in rest
    )
    assert extract_main_texts(page) == [["Title", first, *rest]]


def test_drops_bare_text_after_last_content_container():
    page = f"<div><h1>T</h1><p>{generate_text(1, 30)}</p></div><div><p>{generate_text(2, 20)}</p></div>"
    assert extract_main_texts(f"{page}<div>Buy this</div>") == [
        ["T", generate_text(1, 30), generate_text(2, 20)]
    ]


def test_keeps_lead_paragraph_and_intervening_blocks_before_body():
    lead = generate_text(1, 10)
    body = generate_text(2, 80)
    page = f"<div><h1>T</h1><p>{lead}</p></div><table><tr><td>7</table><div><p>{body}</p></div>"
    assert extract_main_texts(f"<div>Buy this</div>{page}") == [["T", lead, "7", body]]


def test_keeps_headline_preceding_body_container():
    page = f"<div><h1>Title</h1></div><div><p>{generate_text(1, 40)}</p></div><div>Buy this</div>"
    assert extract_main_texts(page) == [["Title", generate_text(1, 40)]]


def test_no_template_is_inferred_from_single_page():
    assert "Listen to this story" in extract_main_texts(unmarked_page(0))[0]


def test_drops_paragraph_on_all_pages_but_keeps_paragraph_on_some():
    def make_page(number):
        quote = "<p>A much quoted line.</p>" * (number % 3 == 0)
        return f"<article>{quote}<p>{generate_text(number, 40)}</p><p>Sign up today.</p></article>"

    expected = [
        ["A much quoted line."] * (n % 3 == 0) + [generate_text(n, 40)]
        for n in range(12)
    ]
    assert extract_main_texts(*map(make_page, range(12))) == expected


def test_duplicate_articles_are_not_treated_as_template():
    pages = [
        f"<div class=ad>{n}</div><article><p>{generate_text(0, 40)}</p></article>"
        for n in range(20)
    ]
    assert extract_main_texts(*pages) == [[generate_text(0, 40)]] * 20


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("just text", ["just text"]),
        ("<p> a&amp;b\n &#x1F381;&nbsp;&lt;p&gt; </p>", ["a&b \U0001f381 <p>"]),
        ("<p>in<b>li</b>ne<br>next<p><b>open<p>last", ["inline next", "open", "last"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c --><p>a",
            ["a"],
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>x<td>y</table>",
            ["one", "two", "x", "y"],
        ),
        (
            "<p>a<span class='ad'>buy</span> b<button>go</button></p><p hidden>c</p>",
            ["a b"],
        ),
        ("<p>a <span hidden>never closed</p><p>b</p>", ["a", "b"]),
        (
            "<title>a <b</title><p title='>'>1 < 2<svg/>!</p><a href='cut off",
            ["1 < 2!"],
        ),
        (
            "<![if x]><p>&#xD800;&#" + "9" * 5_000 + ";</p><!-- cut off",
            ["\ufffd\ufffd"],
        ),
        ("<nav>menu</nav><footer>legal</footer>", []),
        ("<nav>x</nav><article class=topic-social><p>Body</p></article>", ["Body"]),
        ("<form><h1>Title</h1><p>Body</p></form>", ["Title", "Body"]),
        (
            "<section><p>a b c d e f</p></section><section><p>g</p></section>",
            ["a b c d e f", "g"],
        ),
        (
            "<header><h1>Site</h1></header><div id=cookieBar>Accept?</div><main><article>"
            "<header><h1>Title</h1></header><p>Body <a href=x>link</a></p><aside>More</aside>"
            "<form>Email</form></article><section class=user-comments><article>"
            "<p>A comment that is longer than the story</p></article></section></main>",
            ["Title", "Body link"],
        ),
    ],
    ids=lambda value: value[:30] if isinstance(value, str) else "",
)
def test_extracts_blocks_from_single_page(html, blocks):
    assert extract_main_texts(html) == [blocks]


def test_parses_deeply_nested_and_very_long_pages():
    assert extract_main_texts("<div>" * 5_000 + "deep" + "</div>" * 5_000) == [["deep"]]
    assert extract_main_texts("x" + "<a " * 300_000, "y" + "<!--" * 300_000) == [
        ["x"],
        ["y"],
    ]
    pages = [
        "".join(f"<h2>{n} {k}</h2><p>{k} {n}</p>" for k in range(3_000)) for n in "ab"
    ]
    assert [len(blocks) for blocks in extract_main_texts(*pages)] == [6_000, 6_000]


TAGS = "p div li td tr a span svg nav article h1 header script form".split()
HTML_FRAGMENTS = [
    *map("<{}>".format, TAGS),
    *map("</{}>".format, TAGS),
    "<i hidden>",
    "<![",
    "<",
    "&#",
    "x ",
]


@settings(max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_malformed_html_yields_non_empty_trimmed_blocks(pages):
    assert all(
        block and block == block.strip()
        for page in extract_main_texts(*pages)
        for block in page
    )


def test_learns_template_per_host_and_cohort(spark, either_size):
    hosts = ["https://big.example"] * 90 + ["HTTP://me@Small.example:80"] * 3
    rows = [(n, f"{host}/{n}", unmarked_page(n, host)) for n, host in enumerate(hosts)]
    edge_cases = [
        (None, None, None),
        (-1, "not a url", "<p>a"),
        (-1, "not a url", "<p>a"),
        (-2, "", ""),
    ]
    pages_df = create_report_df(
        spark, rows + edge_cases, "page_id long, url string, html string"
    )
    expected = [(n, url, "\n\n".join(make_article(n))) for n, url, _ in rows]
    expected += [(n, url, "a" if html else "") for n, url, html in edge_cases]
    assert to_multiset(
        extract_main_text(with_conflicting_columns(pages_df), 16)
    ) == to_multiset(expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_duplicate_urls_do_not_skew_cohorts(spark, either_size):
    url = "https://big.example/"
    rows = [(None, url, unmarked_page(n)) for n in [*range(60), *[0] * 300]]
    rows += [(n, url, unmarked_page(n)) for n in range(60, 70)]
    pages_df = create_report_df(spark, rows, "page_id long, url string, html string")
    article_numbers = [*range(60), *[0] * 300, *range(60, 70)]
    expected = [
        (row[0], url, "\n\n".join(make_article(n)))
        for row, n in zip(rows, article_numbers)
    ]
    assert to_multiset(extract_main_text(pages_df, 16)) == to_multiset(expected)
