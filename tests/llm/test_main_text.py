"""Tests for sum-product inference, HTML parsing and main text extraction on unseen pages."""

import random
from itertools import product

import numpy as np
import pytest

from patronage.llm import main_text
from patronage.llm.page_tree import parse_page
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"


def made_up_page(seed, paragraphs=None):
    rng = random.Random(seed)
    lines = [
        generate_text(rng.random(), rng.choice([1, 8, 60]))
        for _ in range(1 + (paragraphs or rng.randint(1, 8)))
    ]
    advert = f'<div class="ad">{generate_text(rng.random(), 30)}</div>'
    body = "".join(f"<p>{line}" + advert * (rng.random() < 0.1) for line in lines[1:])
    comments = f'<div id="comments">{f"<p>{generate_text(rng.random(), 50)}</p>" * rng.randint(0, 5)}</div>'
    article = rng.choice(
        ["<article>{}</article>", '<div class="post">{}</div>']
    ).format(f"<h1>{lines[0]}</h1>{body}")
    html = f'<body><nav><a href="/">Home</a></nav>{advert}<div>{article}{comments}</div><footer>&copy; x</footer>'
    return html, "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    return main_text.fit(
        make_dataframe(
            spark,
            "html string, text string",
            [*map(made_up_page, range(150)), (None, None)],
        )
    )


def test_marginals_and_edge_counts_match_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    scores = rng.normal(size=(7, 3))
    potentials = rng.normal(size=(3, 3))
    marginals = np.zeros((7, 3))
    counts = np.zeros((3, 3))
    for states in product(range(3), repeat=7):
        edges = [
            (states[parents[child]], states[child]) for child in np.flatnonzero(depths)
        ]
        weight = np.exp(
            scores[range(7), states].sum() + sum(potentials[edge] for edge in edges)
        )
        marginals[range(7), states] += weight
        np.add.at(counts, tuple(zip(*edges)), weight)
    actual = main_text.compute_tree_marginals(scores, potentials, parents, depths)
    assert np.allclose(actual[0], marginals / marginals[0].sum()) and np.allclose(
        actual[1], counts / marginals[0].sum()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a\n <b>b</b>c &amp; &#233;&nbsp;d <p>e<br>f", ["a bc & é d", "e", "f"]),
        (
            '<title>t</title><p>a<script>x = "</p>"</script>b<!-- <p>c --></p><style>p{}</style>',
            ["ab"],
        ),
        (
            'a<div hidden><p>b</div><span style="display: none">c</span>d<noscript><div>e</div>f</noscript>',
            ["ad"],
        ),
        (
            "<ul><li>a<li>b</ul></div></span><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("1 < 2 <![odd[ x ]]><svg/>and<hr>so", ["1 < 2 and", "so"]),
    ],
)
def test_parses_text_blocks_from_edge_case_markup(html, blocks):
    assert [node.text for node in parse_page(html) if node.text] == blocks


def test_extracts_article_from_unseen_pages_of_any_length_and_depth(spark, model):
    pages = [*map(made_up_page, range(1000, 1100)), made_up_page(1, paragraphs=3000)]
    html, text = made_up_page(2)
    pages.append((html + "<nav>" * 3000 + '<a href="/">Home</a>', text))
    pages_df = make_dataframe(
        spark,
        PAGE_SCHEMA,
        [(page_id, None, html) for page_id, (html, _) in enumerate(pages)],
    )
    assert_same_rows(
        main_text.extract_main_text(pages_df, model),
        [(page_id, None, text) for page_id, (_, text) in enumerate(pages)],
    )


def test_pages_without_text_return_empty_string(spark, model):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (2, None, ""),
        (None, "u", "<script>x</script>"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, f"{PAGE_SCHEMA}, text string, source string", rows)
    )
    result_df = main_text.extract_main_text(
        pages_df, model, keep=["page_id", "url", "text"]
    )
    assert_same_rows(result_df, [(page_id, url, "") for page_id, url, _ in rows])


def test_empty_input_extracts_no_rows_and_fails_to_fit(spark, model):
    assert (
        main_text.extract_main_text(
            make_dataframe(spark, PAGE_SCHEMA, []), model
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="no labelled page"):
        main_text.fit(make_dataframe(spark, "html string, text string", []))
