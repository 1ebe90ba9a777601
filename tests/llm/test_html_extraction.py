"""HTML extraction tests. All pages, including their notices and reader comments, are synthetic."""

import re
from html import unescape

import numpy as np
import pytest

from lossrun.llm import html_extraction, queries
from lossrun.llm.html_blocks import parse_page
from lossrun.llm.html_features import extract_features
from lossrun.llm.html_layouts import generate_synthetic_page
from lossrun.llm.lstm import BlockLabeller
from tests.llm.support import (
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

FIRST = f"{generate_text(1, 60)}."
SECOND = f"{generate_text(2, 45)}."
LINKS = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact</a></ul>"
HTML_WITH_HINTS = f"""<html><head><title>Site</title><style>p {{}}</style></head><body class="nav-open">
<div id="cookieNotice">We use cookies. <button>OK</button></div>
<header><h1>Site</h1>{LINKS}</header>
<div class="page has-sidebar"><main><article><header><h1>Title</h1></header><p>{FIRST}
<div class="ad-slot">{generate_text(3, 30)}</div><p hidden>Unseen</p><p>{SECOND}</p></article>
<section id="comments"><article><p>{generate_text(4, 80)}.</p></article><form><label>Name</label></form>
</section></main><aside><p>{generate_text(5, 50)}.</p></aside></div><footer>&copy; Site</footer>"""
HTML_WITHOUT_HINTS = f"""<div><div>{LINKS}</div><div><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></div>
<div><h3>Related articles</h3>{LINKS}</div>
<div><p>Copyright Site. All rights reserved.</p></div></div>"""
LAYOUTS = {
    "nothing but the article": "{title}{paragraphs}",
    "no container": "<nav>{links}</nav><p class=ad>{other}</p>{title}{paragraphs}<footer>{other}",
    "ids": """<div id=menu>{links}</div><div id=content>{title}{paragraphs}</div>
        <div id=sidebar><p>{other}</div><div id=comments><p>{other}</div><p id=footer>{other}""",
    "meaningless names": """<div class=x1>{links}</div><div class=z3>{title}{paragraphs}</div>
        <div class=k2><h3>Comments</h3><div><b>Ann</b><p>{other}</div></div><div>© {other}</div>""",
    "line breaks": "<div>{links}</div><div>{title}{lines}</div><div class=bottom>© {other}</div>",
    "table": "<table><tr><td>{links}<td>{title}{paragraphs}<tr><td>© {other}</table>",
    "page-wide form": "<form><nav>{links}</nav><div class=story>{title}{paragraphs}</div></form>",
    "blog": """<main><article class="post tag-social category-search"><header>{title}</header>
        <div class=entry-content>{paragraphs}</div><footer>{other}</footer></article></main>""",
    "parts within the article": """<article>{title}{paragraphs}<aside>{other}</aside>
        <section><h2>Comments</h2><article><p>{other}</article></section></article>""",
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("a<b>b</b>c<br>d\n\t e<P>f<hr/>g", ["abc d e", "f g"]),
        ("&lt;p&gt; &amp;amp; &#x41;&#66;&eacute &am", ["<p> &amp; ABé &am"]),
        (
            '<script>x="</p>"</script>a<!-- <p>b --><style>c</STYLE >d<svg/>e<script>f',
            ["ade"],
        ),
        ('<a title="1 > 0">a</a> < b </i></div><p class=x\'y>c<p', ["a < b", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table></html>d", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<!DOCTYPE html><?xml ?> ", []),
        (None, []),
    ],
    ids=range(9),
)
def test_pages_are_split_into_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labeller = BlockLabeller()
    labeller.weights = {
        name: rng.normal(0, 0.3, w.shape) for name, w in labeller.weights.items()
    }
    features = extract_features(
        [parse_page(html) for html in (HTML_WITH_HINTS, "", HTML_WITHOUT_HINTS, "x")]
    )
    labels = rng.choice([0, 1, np.nan], len(features.measures))

    def compute_loss():
        logits = labeller.logits(features)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(labels)

    for name, gradient in labeller.gradients(features, labels).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_before = compute_loss()
        labeller.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def labeller():
    sample = [
        f"<nav>{LINKS}</nav><article><p>{generate_text(n, 200)}.</article>"
        for n in range(10, 40)
    ]
    return html_extraction.train_labeller(sample)


def test_extracts_article_with_and_without_semantic_markup(labeller):
    actual = html_extraction.extract_main_text_batch(
        [HTML_WITH_HINTS, HTML_WITHOUT_HINTS], labeller
    )
    assert actual == [f"Title {FIRST} {SECOND}"] * 2


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(labeller, layout):
    html_pages, expected = [], []
    for seed in range(0, 200, 10):
        texts = [f"{generate_text(seed + n, 20 + 9 * n)}." for n in range(2 + seed % 7)]
        parts = {
            "title": "<h1>Title</h1>",
            "links": LINKS,
            "other": f"{generate_text(seed + 9, 15)}.",
        }
        parts |= {
            "paragraphs": f"<p>{'<p>'.join(texts)}</p>",
            "lines": "<br><br>".join(texts),
        }
        html_pages.append(f"<body>{LAYOUTS[layout].format(**parts)}")
        expected.append(" ".join(["Title", *texts]))
    actual = html_extraction.extract_main_text_batch(html_pages, labeller)
    assert np.mean(np.array(actual) == expected) >= 0.9


def test_block_label_accuracy_on_held_out_pages(labeller):
    words = generate_text(99, 3000).split()
    pages, labels = zip(
        *(generate_synthetic_page(words, seed) for seed in range(9000, 9200))
    )
    assert (
        (labeller.logits(extract_features(pages)) > 0) == np.concatenate(labels)
    ).mean() > 0.98


def test_block_logits_use_bidirectional_context_from_same_page_only(labeller):
    pages = [parse_page(HTML_WITHOUT_HINTS), parse_page(HTML_WITH_HINTS)]
    page_features = extract_features(pages[:1])
    batch_features = extract_features(pages)
    logits = labeller.logits(page_features)
    assert np.allclose(
        labeller.logits(batch_features)[: len(logits)], logits, atol=1e-4
    )
    page_features.measures[4] += 1
    assert (np.abs(labeller.logits(page_features) - logits)[[2, 6]] > 1e-4).all()


def test_extraction_preserves_all_rows_without_truncating_text(spark, labeller):
    paragraphs = [f"{generate_text(n, 20)}." for n in range(5000)]
    long_page = (
        f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End"
    )
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        (2, "u", f"<nav>{LINKS}</nav>", ""),
    ]
    cases += [(3, "u", long_page, " ".join(paragraphs))] * 2
    pages_df = spark.createDataFrame(
        cases, "page_id long, url string, html string, text string"
    )
    result_df = html_extraction.extract_main_text(
        with_clashing_columns(pages_df), labeller
    )
    assert collect_sorted_tuples(result_df) == sort_nulls_last(
        (i, url, text) for i, url, _, text in cases
    )


def test_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(
        pages_df, html_extraction.fit_labeller(pages_df)
    ).isEmpty()


def test_extracts_corpus_articles_with_small_training_sample(spark, medium_tables):
    def extract_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages_df = queries.read_corpus(spark, medium_tables, "pages")
    result_df = html_extraction.extract_main_text(
        pages_df, html_extraction.fit_labeller(pages_df, 40)
    )
    assert collect_sorted_tuples(result_df) == [
        (i, url, extract_article_text(html))
        for i, url, html in collect_sorted_tuples(pages_df)
    ]
