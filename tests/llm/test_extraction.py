"""Test that the min cut gives the minimum-cost labelling and extracts articles from synthetic pages."""

import random
from html import escape
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import COLLIDING_COLUMNS, collect_and_check_rows, get_query_plan
from twinclock.llm.boilerplate import PRIOR_WEIGHTS
from twinclock.llm.extraction import BlockLabeller, extract_main_text, fit_labeller
from twinclock.llm.mincut import min_cut_source_side

LONG_SENTENCE = "This sentence has quite enough words in it to pass for the running text of any article."

LAYOUTS = {
    "semantic": """<header><h1>{word}</h1><nav>{links}</nav></header><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{other}</aside>{rest}
        <footer>{other}</footer></article><section id=comments><article>{comments}</article>
        </section></main><footer>{other}</footer>""",
    "named": """<div class="page has-sidebar"><div id=siteHeader>{word}{links}</div>
        <div class=cookie-bar>{other}</div><div class=post><h1>{title}</h1><div class=entry-content>
        {first}<div class=ad-slot>{other}</div>{rest}</div><div class=post-comments>{comments}</div>
        </div><div class=sidebar>{other}{links}</div><form>{other}<input></form></div>""",
    "opaque": """<div class=a1>{links}</div><div class=b2><div class=c3><h1>{title}</h1>{first}
        {rest}</div><div class=d4><h3>{word}</h3>{links}</div></div><div class=e5>{comments}</div>
        <div class=f6>&copy; {word}. All rights reserved.</div>""",
    "numbered": """<div class=x1>{links}</div><div class=x2><h1>{title}</h1>{first}{rest}</div>
        <div class=x3>{comments}</div><div class=x4>{word} {links}</div>""",
    "table": """<form id=page><table><tr><td colspan=2>{word}<tr><td>{links}<td><h1>{title}</h1>
        {first}{rest}<tr><td colspan=2>&copy; {word}</table></form>""",
    "sections": """<div>{links}</div><div><h1>{title}</h1><section>{first}</section>
        <section>{rest}</section></div><div>{links}</div>""",
}


def make_page(layout: str, seed: int) -> tuple[str, list[str]]:
    """Return the HTML of a synthetic page and the expected text blocks of its article."""
    rng = random.Random(seed)

    def make_sentence(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["one", "twö", "a<b", "R&D", "longer"], k=rng.randint(min_words, max_words)
        )
        return f"{' '.join(words)} {rng.random():.4f}."

    def render_html(texts: list[str]) -> str:
        templates = ["<p>{}</p>"] * 6 + [
            "<p><b>{}</b>\n",
            "<ul><li>{}</ul>",
            "<h2>{}</h2>",
        ]
        return "".join(rng.choice(templates).format(escape(text)) for text in texts)

    title = make_sentence(2, 6)[:-1]
    body = [make_sentence(3, 60) for _ in range(rng.randint(3, 9))]
    comments = [
        f"<div><b>{n}</b><p>{escape(make_sentence(3, 25))}</p></div>"
        for n in range(seed % 5)
    ]
    html = LAYOUTS[layout].format(
        title=escape(title),
        first=render_html(body[:2]),
        rest=render_html(body[2:]),
        word="Gazette",
        links=f"<ul>{'<li><a href=/>Some link</a>' * rng.randint(3, 8)}</ul>",
        other=f"<p>{escape(make_sentence(5, 40))}</p>",
        comments="".join(comments),
    )
    return f"<html><head><title>x</title><script>'<p>'</script></head><body>{html}", [
        title,
        *body,
    ]


def extract_content_blocks(
    html: str, labeller: BlockLabeller = BlockLabeller()
) -> list[str]:
    return [text for text, is_content in labeller.label(html) if is_content]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 8)), max_size=16
    ),
)
def test_min_cut_returns_smallest_minimum_cost_source_side(terminals, edges):
    def cost(labels: tuple[bool, ...]) -> tuple[int, int]:
        unary_cost = sum(
            abs(log_odds)
            for log_odds, label in zip(terminals, labels)
            if (log_odds > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    best_labels = min(product([False, True], repeat=7), key=cost)
    assert min_cut_source_side(terminals, edges) == {
        node for node, label in enumerate(best_labels) if label
    }


def test_fitted_labeller_generalizes_to_unseen_layouts(spark):
    training_rows = [(make_page("semantic", seed)[0],) for seed in range(1000, 1060)]
    labeller = fit_labeller(
        spark.createDataFrame(training_rows * 2, "html string"), sample_pages=40
    )
    assert labeller.weights != PRIOR_WEIGHTS and labeller.weights["in_core"] > 0
    for layout in LAYOUTS:
        pages = [make_page(layout, seed) for seed in range(100)]
        exact_matches = sum(
            extract_content_blocks(html, labeller) == article for html, article in pages
        )
        assert exact_matches >= (100 if layout in ("semantic", "named") else 95), layout


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=sidebar-right><article><h2>{title}</h2>{body}</article><aside>{other}</div>",
        "<form><div class=menu>{links}</div><div id=main><h2>{title}</h2>{body}</div></form>",
        "<div>Site</div>{links}<div id=content><h2>{title}</h2>{body}</div><div>{comments}</div>",
        "<main><h1>{title}</h1>{body}<section><h2>Comments (6)</h2>{comments}</section></main>",
        "<div>{links}</div><div>Get our app today.</div><h1>{title}</h1>{body}<div>&copy; Us</div>",
        "<div>{links}</div><div><h1>{title}</h1>{brief}</div><div>{other}</div>",
        "<div>{other}</div><div class=post-content><h2>{title}</h2>{brief}</div>",
        "<div role=main><h2>{title}</h2>{brief}</div><div>{other}</div>",
        "<main><article><h1>{title}</h1>{brief}</article><article>{other}</article></main>",
        "<title>{title} | Site</title><div class=page-header><h1>{title}</h1></div><div>{body}",
        "<div><h1>{title}</h1><div>{brief}</div><div>{body}</div></div><div>{comments}</div>",
        "<div><h1>{title}</h1><div id=toc>Contents</div>{body}<h2 id=Legal_history>Kept</h2>{body}",
        "<article>{body}<section id=search-engines><h2>Kept: search engines</h2>{brief}</section>",
        "<article>{body}<section id=cookie-notice><h2>Cookie notice</h2><p>We use them.</section>",
        "<div class=sidebar-left><div>{links}</div><div class=col-main><h2>{title}</h2>{body}",
        "<article class='story comments-open'><h2>{title}</h2>{body}</article><aside>{other}",
        "<article class=sponsored><h1>{title}</h1>{brief}</article><div class=sidebar>{other}",
        "<main><h1>{title}</h1>{body}<h2>Comments</h2>{comments}</main>",
        "<article>{body}<h3>Related articles</h3><ul><li>{links}</ul>{brief}</article>",
        "<article>{body}<section><h2>6 thoughts on “A title”</h2>{comments}</section></article>",
        "<article>{brief}<div data-ad-slot=1>{other}</div>{body}</article>",
        "<article>{brief}<div aria-label=Advertisement>{other}</div><div>Anzeige</div>{body}",
        "<article>{body}<div itemtype='https://schema.org/Comment'>{other}</div></article>",
        "<article>{body}<div class=cookiebanner>{other}</div><div id=usercomments>{other}</div>",
        "<site-header>{other}</site-header><div><h1>{title}</h1>{body}<x-comments>{other}",
        "<article>{body}<blockquote>{brief}<footer>Kept author</footer></blockquote></article>",
        "<div>{body}<table><tr class=header><th>Kept</table><h2 class=header>Kept</h2>{body}</div>",
        "<div class=sidebar><div class=content>{other}{other}</div></div><h1>{title}</h1>{brief}",
    ],
    ids=range(28),
)
def test_finds_article_despite_misleading_attributes_and_long_boilerplate(layout):
    html = layout.format(
        title="Kept words of a title",
        body=f"<p>Kept: {LONG_SENTENCE}<p>Kept too.<p>Kept: {LONG_SENTENCE} {LONG_SENTENCE}</p>",
        brief="<p>Kept, though it is a short one.</p>",
        other=f"<p>{LONG_SENTENCE * 5}</p>",
        links="<a href=/>Some link</a>" * 5,
        comments=f"<div><span>A reader</span><p>{LONG_SENTENCE}</p></div>" * 6,
    )
    labelled_blocks = BlockLabeller().label(html)
    assert labelled_blocks == [
        (text, text.startswith("Kept")) for text, _ in labelled_blocks
    ]


def test_keeps_article_section_titled_comments():
    html = f"<article><p>{LONG_SENTENCE}<h2>Comments</h2><p>{LONG_SENTENCE}<ul><li>One kind</ul></article>"
    assert extract_content_blocks(html) == [
        LONG_SENTENCE,
        "Comments",
        LONG_SENTENCE,
        "One kind",
    ]


def test_neighbour_smoothing_keeps_single_link_but_drops_link_list():
    link = "<a href=/x>the full report</a>"
    html = f"<article><p>{LONG_SENTENCE}<p>{link}<p>{LONG_SENTENCE}<ul>{f'<li>{link}' * 3}</ul></article>"
    assert extract_content_blocks(html) == [
        LONG_SENTENCE,
        "the full report",
        LONG_SENTENCE,
    ]
    assert extract_content_blocks(html, BlockLabeller(adjacency=0, kinship=0)) == [
        LONG_SENTENCE,
        LONG_SENTENCE,
    ]


@pytest.mark.parametrize(
    "inner, expected",
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; &#x1F600;&eacute<i>c</i> </p>",
            ["a b &lt; \U0001f600éc"],
        ),
        ("<p>a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ("<p>a<script>'</p><p>'</script>b<!-- <p>c --><style>p{}</style>", ["ab"]),
        (
            "<p>a <span hidden><span>b</span>c</span>d<p style='display: none'>e<p>f",
            ["a d", "f"],
        ),
        (
            "<p>a<button>b</button><svg><title>c</title></svg><select><option>d</select>",
            ["a"],
        ),
        (
            "<p>a</p><span class=ad>b</span><pre><span class=comment>c</span></pre>",
            ["a", "c"],
        ),
        ("<table><tr><th>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl>", list("abcde")),
        ("<p>1 < 2 <![if x]>a<![ ]>b</div></span>", ["1 < 2 ab"]),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"]),
        (
            "<p>© 2020. All rights reserved.<p>a<p>a",
            ["© 2020. All rights reserved.", "a", "a"],
        ),
    ],
    ids=range(10),
)
def test_blocks_contain_only_visible_text(inner, expected):
    assert (
        extract_content_blocks(
            f"<nav>menu</nav><article>{inner}</article><footer>{LONG_SENTENCE}</footer>"
        )
        == expected
    )


@pytest.mark.parametrize("ending", ["<a href='x", "<!-- <p>b</p>", "<script>b", "</"])
def test_truncated_page_does_not_leak_markup(ending):
    assert extract_content_blocks(f"<p>{LONG_SENTENCE}{ending}") == [LONG_SENTENCE]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>&#![]-/'\" a\x00",
                "<p>",
                "</p>",
                "<div hidden>",
                "</div>",
                "<td>",
                "<li>",
                "<h1>",
            ]
            + [
                "<main>",
                "<form>",
                "<b class=ad>",
                "</b>",
                "<a href>",
                "<svg/>",
                "</body>",
                "<br>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_trimmed_blocks(fragments):
    assert all(
        text and text == text.strip()
        for text, _ in BlockLabeller().label("".join(fragments))
    )


def test_handles_edge_case_pages_and_preserves_columns_without_shuffle(spark, capsys):
    expected = {
        None: "",
        "": "",
        f"<nav><a href=/>Home</a></nav><footer>{LONG_SENTENCE}</footer>": "",
        "plain text": "plain text",
        "<div>" * 30_000 + LONG_SENTENCE: LONG_SENTENCE,
        f"<article>{f'<p>{LONG_SENTENCE}' * 20_000}": "\n".join(
            [LONG_SENTENCE] * 20_000
        ),
    }
    pages = spark.createDataFrame([(html,) for html in expected] * 2, "html string")
    pages = pages.select(
        "*",
        *[F.lit(name).alias(name) for name in (*COLLIDING_COLUMNS, "text", "blocks")],
    )
    extracted_df = extract_main_text(pages, fit_labeller(pages))
    rows = collect_and_check_rows(extracted_df)
    assert len(rows) == 12 and all(row["text"] == expected[row["html"]] for row in rows)
    assert "Exchange" not in get_query_plan(extracted_df, capsys)


def test_empty_input_returns_default_labeller_and_no_rows(spark):
    pages = spark.createDataFrame([], "html string")
    assert fit_labeller(pages) == BlockLabeller() and extract_main_text(pages).isEmpty()
