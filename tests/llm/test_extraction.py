"""Tests for main-text extraction from HTML. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tallybook.llm import extraction
from tallybook.llm.crf import Crf
from tallybook.llm.html_blocks import Page
from tallybook.llm.html_layouts import SyntheticPage
from tests.frames import collect_by_key, collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_passthrough_columns,
    random_text,
)

FIRST, SECOND, NOISE = (random_text(count, count) + "." for count in (40, 25, 30))
ARTICLE_HTML = f"<h1>A title</h1><p>{FIRST}</p><h2>Next</h2><ul><li>one item<li>two</ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"A title\n\n{FIRST}\n\nNext\n\none item\n\ntwo\n\n{SECOND}"
NAV_LINKS_HTML = (
    '<ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul>'
)
PAGE_LAYOUTS = [
    f"<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f'<section id="comments"><article><p>{NOISE}</p></article></section></main>'
    f"<aside><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    f'<body class="page sidebar-left"><div class="cookieBar">{NOISE}</div><div id=top>{NAV_LINKS_HTML}</div>'
    f'<div class="post has-comments">{ARTICLE_HTML}<div class="ad-slot">{NOISE}</div></div>'
    f'<div class="user-comments">{f"<p>{NOISE}</p>" * 9}</div>',
    f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; 2020 Example</div></form>",
    f'<article class="top-story">{ARTICLE_HTML}</article><div id=comments>{f"<p>{NOISE}" * 9}</div>'
    "<aside><article><a href=/next>Next story</a></article></aside>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}</table><form><p>{NOISE}</p><input></form>",
    "<article>"
    + ARTICLE_HTML.replace("<h2>", f'<div class="sponsored"><p>{NOISE}</p></div><h2>'),
    "<article><header>"
    + ARTICLE_HTML.replace("</h1>", '</h1><p class="byline">By A</p></header>'),
]


@pytest.fixture(scope="module")
def extractor(spark):
    return extraction.fit_extractor(extraction.generate_synthetic_pages(spark))


def extract_texts(spark, extractor, html_pages) -> list[str]:
    pages_df = documents(spark, enumerate(html_pages))
    rows_by_id = collect_by_key(
        extraction.with_main_text(pages_df, extractor, "text"), "doc_id"
    )
    assert preserves_passthrough_columns(list(rows_by_id.values()))
    return [rows_by_id[n]["text"] for n in range(len(html_pages))]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 7):
        crf = Crf(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        paths = np.array(list(product([0, 1], repeat=length)))
        scores = paths @ features @ crf.weights
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        assert crf.decode(features) == paths[scores.argmax()].astype(bool).tolist()

        log_partition, marginals, transition_counts = crf.expectations(
            features, np.array([0, length])
        )
        path_probs = np.exp(scores - log_partition)
        assert path_probs.sum() == pytest.approx(1) and marginals == pytest.approx(
            path_probs @ paths
        )
        assert transition_counts[0, 1] == pytest.approx(
            path_probs @ (paths[:, :-1] < paths[:, 1:]).sum(axis=1)
        )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a &amp;amp; <b>b</B>c&nbsp;&#x41;\n d<br>e<p>f",
            ["a &amp; bc A d e", "f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        ('<div title="a>b">x<p>y</p>z</div>1 < 2', ["x", "y", "z", "1 < 2"]),
        (
            '<p hidden>a<p>b<svg><text>c</text></svg><i style="display: none">d</i>',
            ["b"],
        ),
        ("</div><b><p>a</b>b</p><svg/>c<!-- never closed <p>d", ["ab", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'0' * 5000}65; &#{'9' * 5000}; &#{'0' * 5000};", ["A \ufffd \ufffd"]),
    ],
    ids=[
        "references",
        "raw_text",
        "nesting",
        "invisible",
        "broken",
        "deep",
        "long_numbers",
    ],
)
def test_parses_html_into_leaf_blocks(html, texts):
    assert [block.text for block in Page(html).blocks] == texts


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    assert extract_texts(spark, extractor, PAGE_LAYOUTS) == [ARTICLE_TEXT] * len(
        PAGE_LAYOUTS
    )


def test_extracts_article_without_semantic_tags_or_class_names(spark, extractor):
    ad_html = '<div class="k2">Sponsored: a made-up offer.</div>'
    html_pages = [
        f'<div class="k1">{ARTICLE_HTML}</div><div class="k3">{f"<p>{NOISE}</p>" * 6}</div>',
        f'<div><h1>Site</h1><p>Its motto.</p></div><div class="k1">{ARTICLE_HTML}</div><div>{NOISE}</div>',
        f'<div>{NAV_LINKS_HTML}</div><div class="k1">{ARTICLE_HTML.replace("<h2>", ad_html + "<h2>")}</div>',
        f"<div>We use cookies.</div><div>{ARTICLE_HTML}</div><div><p>{NOISE}<form><input></form></div>",
    ]
    assert extract_texts(spark, extractor, html_pages) == [ARTICLE_TEXT] * len(
        html_pages
    )


def test_keeps_article_paragraphs_that_resemble_boilerplate(spark, extractor):
    paragraphs = [
        FIRST,
        "Subscribe to our newsletter",
        "one | two | three",
        "All rights reserved.",
    ]
    html = "<article><p>" + "<p>".join(paragraphs)
    assert extract_texts(spark, extractor, [html]) == ["\n\n".join(paragraphs)]


def test_accuracy_on_held_out_synthetic_pages(spark, extractor):
    pages = [SyntheticPage(seed) for seed in range(9000, 9150)]
    texts = extract_texts(spark, extractor, [page.html for page in pages])
    assert np.mean([text == page.main_text for text, page in zip(texts, pages)]) > 0.9


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [random_text(20, seed) for seed in range(5000)]
    long_page = "<article><p>" + "<p>".join(paragraphs)
    html_pages = [
        long_page,
        long_page,
        f"<nav>{NAV_LINKS_HTML}</nav>",
        *EDGE_CASE_TEXTS,
    ]
    texts = extract_texts(spark, extractor, html_pages)
    assert texts[:6] == ["\n\n".join(paragraphs)] * 2 + [""] * 4 and None not in texts


def test_labels_single_article_pages_from_markup(spark):
    pages_df = create_df(
        spark, "html string", [(html,) for html in [*PAGE_LAYOUTS, None]]
    )
    labelled_df = extraction.label_by_markup(pages_df)
    assert collect_sorted_tuples(labelled_df) == sorted(
        (html, ARTICLE_TEXT) for html in PAGE_LAYOUTS[-2:]
    )


def test_handles_empty_inputs(spark):
    empty_df = create_df(spark, "html string", [])
    untrained_extractor = extraction.fit_extractor(extraction.label_by_markup(empty_df))
    assert extract_texts(spark, untrained_extractor, [ARTICLE_HTML]) == [""]
    assert collect_dicts(extraction.with_main_text(empty_df, untrained_extractor)) == []
