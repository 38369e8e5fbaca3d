"""Test main-text extraction on synthetic pages with varied layouts and known article text."""

import random
from html import escape

import pytest

from cartlake.llm.html_text import (
    FeatureWeights,
    find_max_score_span,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    records,
    with_conflicting_columns,
)
from tests.support import make_df

# {title} and {body} (or {sections}) hold the article; all other placeholders are boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>{short}</h1><nav>{links}</nav></header><main><article><header><h1>
        {title}</h1></header>{body}<footer>{short}</footer></article><section id="comments">
        <article><p>{long}</p></article></section></main><aside><p>{long}</p></aside>""",
    "named": """<div id="topMenu">{links}</div><div class="cookie-notice"><p>{long}</p></div>
        <div class="page has-sidebar"><div class="post"><h1>{title}</h1><div class="post-body">
        {body}</div><div class="share">{short}</div></div><div class="sidebar">{long}</div>
        </div>""",
    "unnamed": """<div class="a">{links}</div><div class="b">{short}</div><div class="c">
        <div class="d"><h1>{title}</h1>{body}</div><div class="e"><div><b>{short}</b><p>{long}</p>
        </div><div><b>{short}</b><p>{long}</p></div></div></div><div class="f">{short}</div>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{body}<td>{short}</table>
        <center>{short}</center>""",
    "untitled": """<div><h1>Site</h1><p>Motto</p></div><div><h2>{title}</h2>{body}</div>
        <div><article><p>{short}</p></article></div>""",
    "bare": """<div><p>{short}</p></div><h1>{title}</h1>{body}<div><h3>{short}</h3><p>{long}</p>
        </div>""",
    "replies": """<article><h1>{title}</h1>{body}<section><article><p>{long}</p></article>
        </section></article>""",
    "form": """<form><div>{links}</div><div><h1>{title}</h1>{body}{links}</div>
        <div><input name="q"><button>{short}</button></div></form>""",
    "flat": """<nav>{links}</nav><h1>{title}</h1>{body}<form><p>{long}</p></form>{links}""",
    "sections": """<div>{links}</div><div><div><h1>{title}</h1></div><div>{sections}</div></div>
        <div><p>{short}</p></div>""",
}


def page(rng: random.Random, layout: str) -> tuple[str, str]:
    """Generate a synthetic HTML page and its expected article text."""
    title = generate_text(rng, rng.randint(1, 8))
    blocks = [
        generate_text(rng, rng.choice([1, 5, 40, 90])) + " <&>"
        for _ in range(rng.randint(1, 6))
    ]
    blocks.insert(rng.randint(0, len(blocks)), generate_text(rng, 60))
    links = (
        "<ul>"
        + "".join(f'<li><a href="/">{generate_text(rng, 3)}</a>' for _ in range(12))
        + "</ul>"
    )
    boilerplate = [
        "",
        "",
        f'<div class="ad-slot">{links}</div>',
        "<script>a = '</p>'</script>",
    ]
    html_blocks = [
        escape(block).replace(
            " ", rng.choice([" \n ", " <em>", ' <a href="/"></a>']), 1
        )
        for block in blocks
    ]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(
            f"<p>{block}</p>{rng.choice(boilerplate)}" for block in html_blocks
        ),
        sections="".join(f"<div><p>{block}</p></div>" for block in html_blocks),
        links=links,
        short=generate_text(rng, 12),
        long=generate_text(rng, 50),
    )
    head = f"<head><title>{title}</title><style>p {{}}</style></head>"
    return f"<!DOCTYPE html><html>{head}<body>{html}</body></html>", "\n".join(
        [title, *blocks]
    )


@pytest.fixture(scope="module", params=["prior", "markup", "texts"])
def weights(request, spark) -> FeatureWeights:
    """Fit weights with no training data, markup-derived labels or ground-truth article text."""
    rng = random.Random(1)
    layouts = {"prior": [], "markup": ["semantic"], "texts": LAYOUTS}[request.param]
    rows = [page(rng, layout) for layout in layouts for _ in range(40)]
    article_column = "article" if request.param == "texts" else None
    return fit_weights(
        make_df(spark, "html string, article string", rows), article_column
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_from_unseen_pages(weights, layout):
    rng = random.Random(2)
    for _ in range(40):
        html, article = page(rng, layout)
        assert extract_page_text(html, weights) == article


def test_extraction_continues_past_ad_if_enough_words_follow():
    first, second = (generate_text(random.Random(seed), 80) for seed in range(2))
    html_blocks = [
        f'<div class="text"><p>{text}</p></div>'
        for text in (first, second, "Last words")
    ]
    assert (
        extract_page_text(
            '<div class="ad">Buy</div>'.join(html_blocks), FeatureWeights()
        )
        == f"{first}\n{second}"
    )


def test_words_score_positive_and_tags_negative(weights):
    assert weights["core word"] > weights["rim word"] > 0
    assert 0 > weights["core <p>"] > weights["rim <p>"]


def test_max_score_span_matches_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 15))]
        boundaries = range(len(scores) + 1)
        span_sums = (
            sum(scores[start:end]) for end in boundaries for start in boundaries
        )
        assert sum(scores[i] for i in find_max_score_span(scores)) == max(span_sums)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp;lt; &#233;&#xE9;&nbsp; text", "plain &lt; éé text"),
        ("<p>un<b>broken</b> <i>word</i><br>next<p>last", "unbroken word\nnext\nlast"),
        ("<p>a < b<!-- <p>note</p> --> c<![odd[ x ]]></p><p hidden>no</p>", "a < b c"),
        ("</div></p><nav>only a menu</nav><script>never closed", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=["references", "inline", "comments", "no article", "deep"],
)
def test_handles_malformed_and_unusual_markup(html, text):
    assert extract_page_text(html, FeatureWeights()) == text


def test_extracts_text_from_edge_case_rows(spark):
    long_text = "\n".join(
        generate_text(random.Random(seed), 30) for seed in range(3000)
    )
    cases = {
        None: "",
        "": "",
        "<p>é😀": "é😀",
        "<article><p>" + long_text.replace("\n", "<p>"): long_text,
    }
    rows = [(None, html, html) for html in cases] * 2
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, source string, html string", rows)
    )
    result = records(
        extract_main_text(pages_df.selectExpr("*", "1 AS text"), fit_weights(pages_df))
    )
    assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows)
    assert all(row["text"] == cases[row["source"]] for row in result)
    assert all(row["n_chars"] == len(row["text"]) for row in result)
