"""Tests for HTML block parsing, BiLSTM gradients, and main-text extraction on unseen synthetic pages."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from loanloom.llm.arrays import lengths_to_offsets
from loanloom.llm.bilstm import BiLstm
from loanloom.llm.extraction import (
    block_vectors,
    extract_main_text,
    markup_labels,
    train_block_labeller,
    with_page_maxima,
)
from loanloom.llm.html_blocks import PATH_BITS, LANDMARKS, parse_blocks
from loanloom.llm.page_layouts import generate_page
from tests.llm.corpora import row_multiset, make_documents

ARTICLE_TEXT = "The council met on Monday and agreed, after a long debate, to repair the old bridge before the winter floods."
NEWS_PAGE = f"""<html><head><title>Site</title><style>p {{margin: 0}}</style></head><body class="has-sidebar">
<div class="cookie-consent"><p>We use cookies to make this site work, and you agree to that by reading on.</p></div>
<header><h1>The Daily Example</h1><nav><a href=/>Home</a> <a href=/x>World</a></nav></header>
<main><article><h1>Bridge   to be&nbsp;repaired</h1><p>{ARTICLE_TEXT}<div class="ad-slot">Buy more soap today.</div>
<p>Tom &amp; <a href=/j>Jerry</a> &lt;3 it&#33;<script>var end = "</p>";</script><ul><li>Steel<li>Stone</ul></article>
<section id="comments"><article><p>{ARTICLE_TEXT} I doubt it.</p></article><form><label>Your name</label></form></section>
</main><aside><h2>Most read</h2><p>{ARTICLE_TEXT}</p></aside><footer>&copy; Example</footer>"""


def make_pages(spark, rows):
    return (
        make_documents(spark, rows, "url")
        .withColumnsRenamed({"doc_id": "page_id"})
        .selectExpr("*", "text AS html")
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(make_pages(spark, []))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p><b>one<br><p>t<i>w</i>o\n &amp;amp; three", ["one", "two &amp; three"]),
        (
            "a<!-- b --></div><![bogus[ c ]]><p hidden>d</p><div style='display: none'>e</div> f",
            ["a f"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>1 < 2", ["a", "b", "c", "1 < 2"]),
        (
            "<svg><title>a</title></svg><noscript><p>b</p></noscript>c<br/>d<script>e",
            ["c", "d"],
        ),
        ("cut off &amp", ["cut off &"]),
        pytest.param("cut off" + "<a <!--" * 50_000, ["cut off"], id="endless tag"),
    ],
)
def test_parses_blocks_from_malformed_html(html, texts):
    assert [block.text for block in parse_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = BiLstm(
        {
            name: values.astype(float)
            for name, values in BiLstm.initial(3, 4, 2, rng).weights.items()
        }
    )
    inputs = rng.normal(size=(9, 3))
    offsets = lengths_to_offsets([3, 0, 5, 1])
    labels = rng.random(9) < 0.5

    def compute_loss():
        probabilities = model.predict(inputs, offsets)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(inputs, offsets, labels).items():
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(2)
    model = BiLstm.initial(3, 4, 2, rng)
    inputs = rng.normal(size=(8, 3))
    offsets = lengths_to_offsets([5, 3])
    perturbed = inputs + (np.arange(8) == 2)[:, None]
    assert (
        model.predict(inputs, offsets) != model.predict(perturbed, offsets)
    ).tolist() == [True] * 5 + [False] * 3


@pytest.mark.parametrize(("with_landmarks", "accuracy"), [(True, 0.995), (False, 0.75)])
def test_accuracy_on_held_out_layouts(labeller, with_landmarks, accuracy):
    rng = Random(99)
    parsed_pages = [parse_blocks(generate_page(rng)) for _ in range(200)]
    vectors = block_vectors([block for blocks in parsed_pages for block in blocks])
    if not with_landmarks:
        vectors[:, : len(LANDMARKS)], vectors[:, list(PATH_BITS).index("div")] = 0, 1
    offsets = lengths_to_offsets(list(map(len, parsed_pages)))
    predictions = labeller.predict(with_page_maxima(vectors, offsets), offsets) >= 0.5
    assert (
        predictions == np.concatenate(list(map(markup_labels, parsed_pages)))
    ).mean() >= accuracy


def test_extracts_article_text_from_full_pages(spark, labeller):
    cases = [
        (
            1,
            NEWS_PAGE,
            f"Bridge to be repaired\n{ARTICLE_TEXT}\nTom & Jerry <3 it!\nSteel\nStone",
        ),
        (
            2,
            f"<nav>Home</nav><article>{f'<p>{ARTICLE_TEXT}' * 20_000}</article><footer>Bye",
            "\n".join([ARTICLE_TEXT] * 20_000),
        ),
        (3, f"{'<div>' * 20_000}<article><p>{ARTICLE_TEXT}", ARTICLE_TEXT),
        (
            4,
            f"<div><a>Home</a></div><div><a>News</a></div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><a>Top</a>",
            f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}",
        ),
        (5, f"<p>{ARTICLE_TEXT}</p>", ARTICLE_TEXT),
        (5, f"<p>{ARTICLE_TEXT}</p>", ARTICLE_TEXT),
        (6, "<nav><a>Only a menu</a></nav>", ""),
        (7, "", ""),
        (7, "<p>Hello &amp; welcome</p><p>Bye</p>", "Hello & welcome\nBye"),
        (
            8,
            f"<div class=content-sidebar-wrap><article><p>{ARTICLE_TEXT}</article><aside>More</aside></div>",
            ARTICLE_TEXT,
        ),
        (None, None, ""),
    ]
    result_df = extract_main_text(
        make_pages(spark, [case[:2] for case in cases]), labeller
    )
    assert row_multiset(result_df, "page_id", "text") == Counter(
        (page_id, text) for page_id, _, text in cases
    )
    assert extract_main_text(make_pages(spark, []), labeller).collect() == []
