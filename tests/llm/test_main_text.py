"""Test HTML block parsing, the CRF and main-text extraction on synthetic pages."""

import itertools
import random

import numpy as np
import pytest

from shelfhouse.llm.block_features import extract_block_features
from shelfhouse.llm.crf import SequenceBatch, Crf, fit_crf, negative_log_likelihood
from shelfhouse.llm.html_blocks import parse_page
from shelfhouse.llm.main_text import extract_main_text, train_extractor
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_prose, table

EXPECTED_BLOCKS_BY_HTML = {
    "<p>a <b>b</b>c\n\t d</p><p> </p>": ["a bc d"],
    "&lt;e&gt; &amp;amp; &#233;&#x41;": ["<e> &amp; éA"],
    "<p><b>one<br><p>two</i></span><div>three</div>four": [
        "one",
        "two",
        "three",
        "four",
    ],
    "<ul><li>one<li>two</ul><table><tr><td>3<td>4<tr><td>5": [
        "one",
        "two",
        "3",
        "4",
        "5",
    ],
    "<title>t</title><style>p{}</style>a<script>'</p><p>x'</script><!-- <p>c -->b": [
        "ab"
    ],
    "<p>a<span hidden>b<span>c</span>d</span>e<svg><g><text>f</text></g></svg>g</p>": [
        "aeg"
    ],
    '<body style="display: none"><div style="DISPLAY:none"><p>a</div><p title="x>y">b': [
        "b"
    ],
    "<p>a<noscript><p>b</p></noscript>c</p><p hidden>d<p>e": ["ac", "e"],
    "1 < 2 <![x]> <?pi?> and <unfinished": ["1 < 2 and"],
    "<svg/><SCRIPT src='x'/>a<!-->b<STYLE>c</STYLE >d<!-- never closed <p>e": ["abd"],
    "": [],
}


@pytest.mark.parametrize("html", EXPECTED_BLOCKS_BY_HTML)
def test_parses_html_into_blocks(html):
    assert [block.text for block in parse_page(html).blocks] == EXPECTED_BLOCKS_BY_HTML[
        html
    ]


@pytest.mark.parametrize(
    "piece", ["<", "<a ", "<a b='", "<!--", "</", "<p>", "</p>", "&#1", "9"]
)
def test_parses_repeated_malformed_markup_in_linear_time(piece):
    assert parse_page("<p>start<p>&#" + piece * 200_000).blocks[0].text == "start"


def test_unclosed_link_ends_with_parent_element():
    page = parse_page(
        '<li><a href="/">menu</li><p>see <a href="/">this</a> <a name="x">text</a>'
    )
    assert [block.link_chars for block in page.blocks] == [4, 4]


def test_roles_match_class_name_tokens_and_ignore_generated_names():
    expected_by_class = {
        "top-ad2": True,
        "topAd": True,
        "AD_SLOT": True,
        "f3ad9c": False,
        "shadow": False,
    }
    page = parse_page(
        "".join(f'<div class="{name}"><p>text</div>' for name in expected_by_class)
    )
    features, _ = extract_block_features(page)
    assert ["role:advert" in block_features for block_features in features] == list(
        expected_by_class.values()
    )


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 0, 1, 5])
    batch = SequenceBatch([[str(n)] for n in range(9)], rng.integers(0, 2, 9), lengths)
    scores = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2, 2))
    path_scores = {
        labels: scores @ labels
        + sum(
            transitions[batch.edges[n], labels[n - 1], labels[n]]
            for n in (1, 2, 5, 6, 7, 8)
        )
        for labels in itertools.product((0, 1), repeat=9)
    }
    return batch, scores, transitions, path_scores


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_likelihood_match_brute_force(seed):
    batch, scores, transitions, path_scores = make_random_crf(seed)
    best_path = max(path_scores, key=path_scores.get)
    crf = Crf({str(n): score for n, score in enumerate(scores)}, transitions)
    assert tuple(crf.decode(batch)) == best_path
    loss, _, _ = negative_log_likelihood(
        batch, np.array(best_path), scores, transitions
    )
    assert loss == pytest.approx(
        np.logaddexp.reduce(list(path_scores.values())) - path_scores[best_path]
    )


def test_gradient_matches_finite_differences():
    (batch, scores, transitions, _), (_, score_delta, transition_delta, _) = (
        make_random_crf(0),
        make_random_crf(1),
    )
    labels = np.arange(9) % 2
    loss, score_grad, transition_grad = negative_log_likelihood(
        batch, labels, scores, transitions
    )
    perturbed_params = (
        scores + 1e-7 * score_delta,
        transitions + 1e-7 * transition_delta,
    )
    perturbed_result = negative_log_likelihood(batch, labels, *perturbed_params)
    slope = score_grad @ score_delta + (transition_grad * transition_delta).sum()
    assert (perturbed_result[0] - loss) / 1e-7 == pytest.approx(slope, rel=1e-4)


def test_transitions_determine_labels_when_features_are_empty():
    features = [["good"], [], [], ["bad"], [], []] * 30
    batch = SequenceBatch(features, np.zeros(180, int), np.full(60, 3))
    labels = np.tile([1, 1, 1, 0, 0, 0], 30)
    assert (fit_crf(batch, labels, 1).decode(batch) == labels).all()


def labelled_page(seed, paragraphs=None):
    rng = random.Random(seed)

    def make_line(max_words):
        return " ".join(generate_prose(rng.random(), rng.randint(1, max_words)).split())

    def make_section(tag, class_name, inner_html):
        div_html = f'<div class="{class_name}">{inner_html}</div>'
        return f"<{tag}>{inner_html}</{tag}>" if tag and seed % 2 else div_html

    title, *body = lines = [
        make_line(8),
        *(make_line(60) for _ in range(paragraphs or rng.randint(1, 8))),
    ]
    article_blocks = [f"<p>{text}</p>" for text in body]
    article_blocks.insert(
        rng.randint(0, len(article_blocks)), make_section(None, "advert", make_line(30))
    )
    sections = [
        make_section("header", "masthead", f"<h1>{make_line(2)}</h1>"),
        make_section(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{make_line(2)}</a>' for _ in range(4)),
        ),
        make_section("article", "post", f"<h1>{title}</h1>{''.join(article_blocks)}"),
        make_section(None, "comments", f"<article><p>{make_line(80)}</p></article>"),
        make_section("aside", "sidebar", f"<p>{make_line(40)}</p>"),
        make_section(
            "form",
            "newsletter",
            f"<p>{make_line(20)}</p><button>{make_line(1)}</button>",
        ),
        make_section("footer", "legal", make_line(12)),
    ]
    return f"<html><title>{title}</title><body>{''.join(sections)}", "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    pages = [*map(labelled_page, range(80)), labelled_page(0), (None, None)]
    return train_extractor(table(spark, pages, "html string, text string"))


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages = [*map(labelled_page, range(100, 160)), labelled_page(7, paragraphs=5000)]
    result_df = extract_main_text(
        table(spark, pages, "html string, text string"), model
    )
    assert_same_rows(result_df, pages)


def test_handles_edge_case_pages(spark, model):
    html, text = labelled_page(3)
    nested_html = html.replace("<body>", "<div>" * 20_000)
    pages = [
        (None, ""),
        ("", ""),
        ("<nav><a href='/'>Home</a></nav>", ""),
        *[(nested_html, text)] * 2,
    ]
    result_df = extract_main_text(
        table(spark, pages, "html string, _results string"), model
    )
    assert_same_rows(result_df, [(*page, page[1]) for page in pages])


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = table(spark, [], "html string, text string")
    assert extract_main_text(empty_df, model).collect() == []
    page_df = table(spark, [labelled_page(1)], "html string, text string")
    assert extract_main_text(page_df, train_extractor(empty_df)).first().text == ""
