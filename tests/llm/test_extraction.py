"""Tests for main text extraction. The test pages are fictional and hand-written, unlike the generated training pages."""

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.extraction.features import NUM_HASH_SLOTS, Features
from tallyward.llm.extraction.leaves import parse_leaves, text_of
from tallyward.llm.extraction.main_text import extract_main_text
from tallyward.llm.extraction.network import BlockLabeller
from tallyward.llm.extraction.training import fit_block_labeller, train
from tallyward.llm.queries import page_main_text
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    table,
    add_conflicting_columns,
    words,
)
from tests.llm.site_layouts import SITE_LAYOUTS
from tests.llm.unseen_layouts import UNSEEN_LAYOUTS

# {M} and {T} are placeholders for an article paragraph and heading; {x} and {t} are their boilerplate equivalents.
LAYOUTS = [
    """<header><h1><a href=/>{t}</a></h1><p>{t}</p></header><nav><a href=/a>{t}</a> <a href=/b>{t}</a></nav><main>
    <article><h1>{T}</h1><p>{M}<p>{M}<aside class=promo><p>{x}</p></aside><h2>{T}</h2><p>{M}</p><ul><li>{T}<li>{T}</ul>
    </article><section id=comments><h2>Comments</h2><article><p>{x}</p></article><article><p>{x}</p></article></section>
    </main><aside><h3>{t}</h3><p>{x}</p></aside><footer><p>{x}</p></footer>""",
    """<div id=cookie-notice><p>{x}</p><button>OK</button></div><div class="page has-sidebar"><div class=menu><a href=/>
    {t}</a></div><div class=post-content><h1>{T}</h1><div>{M}</div><div class=ad-box>{x}</div><div>{M}</div></div>
    <div class=sidebar-widget><p>{x}</p></div><div class=commentList><div class=comment><b>{t}</b><p>{x}</p></div></div>
    </div><div id=footer>{x}</div>""",
    """<table><tr><td colspan=2><a href=/>{t}</a> | <a href=/b>{t}</a><tr><td><a href=/c>{t}</a><br><a href=/d>{t}</a>
    <td><h1>{T}</h1><p>{M}<p><font size=2>{M}</font><p>{M}<tr><td colspan=2>&copy; {t}</table>""",
    """<div class=q1><div class=q2><a href=/>{t}</a><a href=/b>{t}</a></div><div class=q3><h1>{T}</h1><p>{M}</p>
    <blockquote>{M}</blockquote><p>{M}</p></div><div class=q4><h3>{t}</h3><div class=q5><span>{t}</span><p>{x}</p></div>
    <div class=q5><span>{t}</span><p>{x}</p></div></div><div class=q6><a href=/c>{t}</a> &copy; {t}</div></div>""",
    """<form id=aspnetForm><div role=navigation><a href=/>{t}</a></div><div role=main><h1>{T}</h1><p>{M}</p>
    <p style="display: none">{x}</p><pre>{M}</pre><p>{M}</p></div><div class=newsletter><p>{x}</p><label>{t}</label>
    <input></div><div role=contentinfo>{x}</div></form>""",
    "<nav><a href=/>{t}</a></nav><div id=content><h2>{T}</h2>{M}<br><br>{M}</div><div class=copyright>{t}</div>",
    "<h1>{T}</h1><p>{M}</p><p>{M}</p>",
    "<p>{M}</p>",
    "{M}",
    "<nav><a href=/>{t}</a></nav><div class=ad>{x}</div><footer>{x}</footer>",
]
# HTML fragments to append to the end of an article.
CLOSING_SECTIONS = [
    "<h2>{T}</h2><p>{M}</p>",
    "<section><h2>{T}</h2><p>{M}</p></section>",
    '<section id="legal-background"><h2>{T}</h2><p>{M}</p></section>',
    '<h2><a href="#s">{T}</a></h2>',
    '<p>{M} <span class="ad">{x}</span> {M}</p>',
    "<p>{M} <span hidden>{t}</span></p>",
    "<section><h2>{T}</h2><section><h3>{T}</h3><p>{M}</p></section></section>",
    "<div><div><p>{M}</p><p>{M}</p></div></div>",
    "<form><label>{t}</label><input><button>{t}</button></form><p>{M}</p>",
]


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    article_parts = []

    def fill_placeholder(match: re.Match) -> str:
        num_words = 3 if match[1] in "Tt" else 12 + (seed + match.start()) % 50
        text = " ".join(words(seed * 10_000 + match.start(), num_words)) + "." * (
            num_words > 3
        )
        article_parts.extend([text] if match[1].isupper() else [])
        return text

    return re.sub(r"\{(\w)\}", fill_placeholder, layout), " ".join(article_parts)


def extract_leaf_texts(page: str) -> list[str]:
    return [leaf.text for leaf in parse_leaves(page)]


@pytest.fixture(scope="module")
def labeller(spark):
    return fit_block_labeller(table(spark, [], "html string"))


def test_extracts_exact_article_text_from_sample_pages(spark, medium_tables):
    expected = {}
    for page in read_sample_rows(medium_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page["page_id"]] = (page["url"], text, len(text))
    assert {
        row[0]: row[1:4] for row in page_main_text(spark, medium_tables).collect()
    } == expected


def test_keeps_article_sections_and_removes_inline_ads(spark, small_tables, tmp_path):
    rows, expected = [], []
    for page_id, page in enumerate(
        read_sample_rows(small_tables, "pages")[:50] * len(CLOSING_SECTIONS)
    ):
        section_html, section_text = render_layout(
            CLOSING_SECTIONS[page_id // 50], page_id
        )
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        rows.append(
            (
                page_id,
                page["url"],
                page["html"].replace("</article>", f"{section_html}</article>"),
            )
        )
        expected.append(" ".join(f"{html.unescape(article)} {section_text}".split()))
    table(spark, rows, "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = page_main_text(spark, str(tmp_path)).collect()
    failed_sections = [
        row.page_id // 50 for row in actual if row.text != expected[row.page_id]
    ]
    assert len(actual) == 450 and all(
        failed_sections.count(section) <= 1 for section in failed_sections
    ), failed_sections


def test_extraction_is_independent_of_nesting_depth(labeller):
    for seed in range(10):
        page, article = render_layout(
            "<article><h1>{T}</h1><p>{M}</p><p>{M}</p><aside><p>{x}</p></aside></article>",
            seed,
        )
        for depth in (4, 600, 20_000):
            leaves = parse_leaves(
                "".join(f"<div id=q{name}>" for name in words(seed, depth))
                + "</ul>" * depth
                + page
            )
            assert (
                text_of(leaves, labeller.scores(Features.of([leaves])) > 0) == article
            )


def test_inline_leaf_adds_no_whitespace_and_closes_with_its_paragraph():
    leaves = parse_leaves(
        "<p>un<span class=ad> x <span>y</span> z</span>cut <b hidden>h</b>, on<i class=ad>open<p>next"
    )
    assert [leaf.text for leaf in leaves] == [
        "un",
        "x y z",
        "cut",
        "h",
        ", on",
        "open",
        "next",
    ]
    assert text_of(leaves, [True] * 7) == "un x y zcut h, onopen next"
    assert (
        text_of(leaves, [leaf.element.tag == "p" for leaf in leaves])
        == "uncut , on next"
    )


def test_accuracy_on_hand_written_layouts(spark, labeller):
    rows = [
        (i, *render_layout(layout, seed))
        for i, layout in enumerate(LAYOUTS)
        for seed in range(20)
    ]
    actual = extract_main_text(
        table(spark, rows, "layout int, html string, expected string"), labeller
    ).collect()
    match_counts = [
        sum(row.text == row.expected for row in actual if row.layout == i)
        for i in range(len(LAYOUTS))
    ]
    assert min(match_counts) >= 18, match_counts


@pytest.mark.parametrize(
    ("layouts", "share"),
    [(SITE_LAYOUTS, 0.9), (UNSEEN_LAYOUTS, 0.75)],
    ids=["known", "unseen"],
)
def test_accuracy_on_common_site_layouts(spark, labeller, layouts, share):
    """Of the unseen layouts, the book chapter and the questions and answers are known to come out wrong."""
    rows = [
        (name, *render_layout(layout, seed))
        for name, layout in layouts.items()
        for seed in range(20)
    ]
    actual = extract_main_text(
        table(spark, rows, "layout string, html string, expected string"), labeller
    ).collect()
    match_counts = Counter(row.layout for row in actual if row.text == row.expected)
    assert match_counts.total() >= share * len(rows), match_counts


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>c <i> d</i><br>e</P>f", ["abc d e", "f"]),
        ("<p>&amp;lt; &eacute;&#233;&#xE9; &copy x&nbsp;\n y</p>", ["&lt; ééé © x y"]),
        (
            "<title>t</title><script>x='</p><p>no'</script>a<!-- <p>no</p> -->b<STYLE>p{}</style >c",
            ["abc"],
        ),
        ("""<div title="a > b" data-x='<p>'>1 < 2 > 0<svg/>!</div>""", ["1 < 2 > 0!"]),
        (
            "\ufeff<?xml?><!DOCTYPE html><ul><li>a<li>b</ul></div></div>c<p class='cut",
            ["a", "b", "c"],
        ),
        ("a<script>never closed<p>b", ["a"]),
    ],
)
def test_parses_leaf_text(page, expected):
    assert extract_leaf_texts(page) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<div |</div>|<h1>|</h2>|<a href>|<td>|>|=|'|&|x|<!--|-->|\x1c".split(
                "|"
            )
        )
    )
)
def test_features_are_finite_for_arbitrary_markup(parts):
    assert np.isfinite(Features.of([parse_leaves("".join(parts))]).measures).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = Features.of(
        [parse_leaves(render_layout(layout, 1)[0]) for layout in LAYOUTS[4:]] + [[]]
    )
    vocabularies = dict.fromkeys(["paths", "words"], 1 + np.arange(NUM_HASH_SLOTS) % 7)
    initial_weights = BlockLabeller.untrained(vocabularies, rng).weights
    model = BlockLabeller(
        vocabularies,
        {
            name: rng.normal(0, 0.3, weight.shape)
            for name, weight in initial_weights.items()
        },
    )
    labels = rng.integers(2, size=features.bounds[-1])
    sample_weights = rng.random(features.bounds[-1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = BlockLabeller(
            vocabularies, model.weights | {name: model.weights[name] + delta}
        ).scores(features)
        return sample_weights @ (np.logaddexp(0, scores) - labels * scores)

    for name, gradient in model.gradients(features, labels, sample_weights).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert compute_loss(name, delta) - compute_loss(name, -delta) == pytest.approx(
            2 * (gradient * delta).sum(), rel=1e-4
        ), name


def test_block_score_uses_long_range_context_in_both_directions():
    def make_leaves(first_class: str, last_class: str):
        return parse_leaves(
            f"<div class={first_class}>x</div>{'<p>same words</p>' * 9}<div class={last_class}>x</div>"
        )

    cases = [
        (make_leaves(first, last), first == last == "yes")
        for first in ("yes", "nay")
        for last in ("yes", "nay")
    ]
    model = train(
        [(leaves, [float(is_main)] * len(leaves)) for leaves, is_main in cases] * 8,
        epochs=150,
    )
    assert [model.scores(Features.of([leaves]))[5] > 0 for leaves, _ in cases] == [
        True,
        False,
        False,
        False,
    ]


def test_handles_edge_case_rows(spark, labeller):
    page, article = render_layout(LAYOUTS[0], 1)
    long_page, long_article = render_layout(
        "<nav><a href=/>{t}</a></nav><article><h1>{T}</h1>" + "<p>{M}" * 12_000, 2
    )
    rows = [
        (None, ""),
        ("", ""),
        ("<p> </p>", ""),
        ("<div>" * 50_000, ""),
        (page, article),
        (page, article),
    ]
    rows.append(
        (
            page.replace("</ul>", f"</ul><p>{' Reply' * 900}</p>"),
            article + " Reply" * 900,
        )
    )
    pages_df = table(
        spark, [*rows, (long_page, long_article)], "html string, expected string"
    )
    actual = extract_main_text(
        add_conflicting_columns(pages_df, "TEXT", "n_blocks"), labeller
    ).collect()
    assert len(actual) == 8 and all(row.text == row.expected for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_empty_input(spark, labeller):
    assert extract_main_text(table(spark, [], "html string"), labeller).collect() == []


def test_save_and_load_preserves_scores(spark, tmp_path):
    leaves = parse_leaves(render_layout(LAYOUTS[0], 0)[0])
    path = str(tmp_path / "labeller.json")
    model = train([(leaves, [i % 2 for i in range(len(leaves))])] * 30)
    features = Features.of([leaves])
    model.save(spark, path)
    assert np.array_equal(
        BlockLabeller.load(spark, path).scores(features), model.scores(features)
    )
    with pytest.raises(FileExistsError):
        model.save(spark, path)
