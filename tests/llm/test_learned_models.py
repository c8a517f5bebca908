"""Test random field inference against brute force, and the line and tree models on held-out data."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from leadledger.llm.dom import Nodes
from leadledger.llm.extraction import extract_main_text, train_extractor
from leadledger.llm.line_quality import score_documents, train_line_model
from leadledger.llm.random_fields import Forest, sum_product
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TREES = Forest(
    *np.array(
        [[-1, 0, 0, 2, 2, 4, -1, 6], [0, 1, 1, 2, 2, 3, 0, 1], [0, 1, 0, 1, 0, 1, 0, 1]]
    )
)


@pytest.mark.parametrize("forest", [TREES, Forest.of_chains(np.array([5, 0, 1, 2]))])
def test_sum_product_matches_exhaustive_enumeration(forest):
    rng = np.random.default_rng(8)
    scores = rng.normal(0, 2, 8)
    pairwise = rng.normal(0, 2, (2, 2, 2))
    labellings = np.array(list(product([0, 1], repeat=8)))
    children = forest.children
    edge_scores = pairwise[
        forest.edge_kinds[children],
        labellings[:, forest.parents[children]],
        labellings[:, children],
    ]
    weights = np.exp(labellings @ scores + edge_scores.sum(axis=1))
    beliefs = sum_product(forest, scores, pairwise)
    assert beliefs.marginals == pytest.approx(weights @ labellings / weights.sum())
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))


def test_line_model_classifies_quality_and_weights_lines_by_length(spark):
    rng = Random(2)

    def generate_sample(is_high_quality):
        text = generate_text(rng, rng.randint(40, 150))
        return (
            text
            if is_high_quality
            else text.replace(" ", rng.choice([" | ", "$$$ ", "!! "]))
        )

    rows = [(doc_id, generate_sample(doc_id % 3 > 0)) for doc_id in range(300)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    labels += [(1, 1), (2, None), (None, 0), (999, 1)]
    labels = create_df(spark, "doc_id long, quality int", labels)
    model = train_line_model(
        documents(spark, [*rows, rows[1], (4, None)]), labels, max_documents=150
    )

    clean_text = generate_text(rng, 90).replace("\n", " ")
    mixed_text = f"{clean_text}\n\n{'$$$ '.join(clean_text.split()[:20])}"
    edge_case_rows = [
        (None, mixed_text),
        (500, generate_text(rng, 30_000)),
        *enumerate(EDGE_CASE_TEXTS[:5], 600),
    ]
    scored = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows + edge_case_rows), model
        ).collect()
    }
    assert all(
        (scored[doc_id].score > 0.5) == (doc_id % 3 > 0) for doc_id in range(200, 300)
    )
    assert [round(score) for score in scored[None].line_scores] == [1, 0]
    assert 0.6 < scored[None].score < 0.9 < scored[500].score
    assert [scored[doc_id].score for doc_id in range(600, 605)] == [0] * 5


def test_scores_default_to_one_half_without_labels(spark):
    model = train_line_model(
        documents(spark, []), create_df(spark, "doc_id long, quality int", [])
    )
    scored_df = score_documents(documents(spark, [(1, "a\nb")] * 2), model)
    assert collect_sorted(scored_df, "score") == [(0.5,)] * 2
    assert score_documents(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n e<P>f</div></p>g", ["a bc d e", "f", "g"]),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><style>p{}</style>x",
            ["x"],
        ),
        (
            '<div title="a > b">1 < 2 &amp;lt; &eacute;&#x41;&nbsp;&am</div>',
            ["1 < 2 &lt; éA &am"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table><svg/>e<a href='x",
            ["a", "b", "c", "d", "e"],
        ),
        ("&#" + "1" * 5000 + ";&#" + "0" * 5000 + "65;", ["�A"]),
    ],
    ids=["implied ends", "unshown", "references", "lists", "long numbers"],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    nodes = Nodes()
    nodes.add_page(html)
    assert [text for text in nodes.texts if text] == blocks


def generate_html_page(rng, num_paragraphs):
    def generate_line(num_words):
        return " ".join(generate_text(rng, num_words).split())

    blocks = [
        generate_line(6),
        *(generate_line(rng.choice([1, 30, 60])) for _ in range(num_paragraphs)),
    ]
    tag = rng.choice(["article", "div"])
    advert = f"<div class='ad'>{generate_line(30)}</div>" * rng.randint(0, 1)
    article = f"<{tag}><h1>{blocks[0]}</h1>{advert}<p>{'<p>'.join(blocks[1:])}</{tag}>"
    menu = "".join(f"<li><a href=/>{generate_line(2)}</a>" for _ in range(5))
    boilerplate = f"<div id=comments><p>{generate_line(60)}</div><footer>{generate_line(20)}</footer>"
    return f"<ul>{menu}</ul>{article}{boilerplate}", "\n\n".join(blocks)


def test_tree_model_extracts_main_text_from_held_out_pages(spark):
    rng = Random(8)
    pages = [generate_html_page(rng, rng.randint(1, 6)) for _ in range(120)]
    train_df = create_df(
        spark,
        "html string, text string",
        [*pages[:80], (None, "x"), ("x", None), pages[0]],
    )
    model = train_extractor(train_df, max_pages=60)

    held_out_pages = [
        *pages[80:],
        generate_html_page(rng, 1500),
        (None, ""),
        ("", ""),
        ("<div>" * 3000, ""),
    ]
    rows = [
        (n % 40 or None, None, html, text)
        for n, (html, text) in enumerate(held_out_pages)
    ]
    input_df = create_df(
        spark, "page_id long, url string, html string, text string", rows
    )
    expected = sort_rows((page_id, url, text) for page_id, url, _, text in rows)
    assert collect_sorted(extract_main_text(input_df, model)) == expected
    assert extract_main_text(input_df.limit(0), model).collect() == []
    untrained_model = train_extractor(train_df.limit(0))
    assert set(
        collect_sorted(extract_main_text(input_df, untrained_model), "text")
    ) == {("",)}
