"""Train the block labeller on an unlabelled crawl."""

import random
import string
from dataclasses import replace
from itertools import batched, chain

import numpy as np
from pyspark.sql import DataFrame

from tallyward.llm.arrays import unique_per_segment
from tallyward.llm.extraction.features import NUM_HASH_SLOTS, Features
from tallyward.llm.extraction.layouts import MAIN_TEXT_MARK, generate_synthetic_page
from tallyward.llm.extraction.leaves import HIDDEN_MARKER, Leaf, parse_leaves
from tallyward.llm.extraction.network import BlockLabeller
from tallyward.llm.sampling import bounded_sample

# A page's leaves and their labels: 1 for main text, 0 for boilerplate and NaN for unknown.
LabelledPage = tuple[list[Leaf], list[float]]

_BOILERPLATE_LANDMARKS = frozenset(["<nav>", "<aside>", "<footer>", HIDDEN_MARKER])
_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02
# Word embeddings use strong weight decay, so only consistently predictive words affect the score.
_WORD_WEIGHT_DECAY = 3.0
# A name or word must appear in this many pages to get an embedding, since rarer ones would only be memorised.
_MIN_PAGE_FREQUENCY = {"paths": 4, "words": 24}
_MIN_PROSE_WORDS = 20_000


def fit_block_labeller(
    pages_df: DataFrame,
    *,
    sample_pages: int = 200,
    sample_page_bytes: int = 100_000,
    layouts: int = 2400,
    seed: int = 0,
) -> BlockLabeller:
    """Train a labeller on up to ``sample_pages`` complete pages, each with at most ``sample_page_bytes`` of ``html``.

    The sample is used in two ways: its leaves are weakly labelled wherever the markup is unambiguous, and its text
    fills ``layouts`` synthetic pages whose labels are all known. Null pages are skipped. If the sample is small or
    empty, random words fill the synthetic pages, so a model is always returned. Training is deterministic for the same
    pages and seed.
    """
    eligible_df = pages_df.selectExpr("binary(string(html)) AS html").filter(
        f"length(html) <= {sample_page_bytes}"
    )
    parsed_pages = [
        parse_leaves(row.html.decode(errors="replace"))
        for row in bounded_sample(eligible_df, sample_pages).collect()
    ]
    words = _prose(parsed_pages, random.Random(seed))
    synthetic_pages = [
        _label_synthetic_page(generate_synthetic_page(words, seed * layouts + i))
        for i in range(layouts)
    ]
    return train([*synthetic_pages, *map(_label_from_markup, parsed_pages)], seed=seed)


def train(pages: list[LabelledPage], epochs: int = 9, seed: int = 0) -> BlockLabeller:
    """Fit a labeller with AdamW. Pages are batched by length, and longer leaves get a higher sample weight."""
    batches = []
    for page_batch in batched(
        sorted((page for page in pages if page[0]), key=lambda page: len(page[0])),
        _BATCH_SIZE,
    ):
        features = Features.of([leaves for leaves, _ in page_batch])
        labels = np.fromiter(
            chain.from_iterable(labels for _, labels in page_batch), np.float32
        )
        sample_weights = np.log(
            2 + np.diff(features.words.bounds), dtype=np.float32
        ) * ~np.isnan(labels)
        batches.append((features, np.nan_to_num(labels), sample_weights / _BATCH_SIZE))

    rng = np.random.default_rng(seed)
    vocabularies = {
        bag: _vocabulary([batch[0] for batch in batches], bag)
        for bag in _MIN_PAGE_FREQUENCY
    }
    labeller = BlockLabeller.untrained(vocabularies, rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(weight) for name, weight in labeller.weights.items()}
        for _ in range(2)
    )
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    for step, batch_index in enumerate(batch_order, 1):
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (len(batch_order) + 1)))
        for name, gradient in labeller.gradients(*batches[batch_index]).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            update = (
                exp_avg[name]
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8)
            )
            weight_decay = _WORD_WEIGHT_DECAY if name == "words" else _WEIGHT_DECAY
            labeller.weights[name] -= learning_rate * (
                update + weight_decay * labeller.weights[name]
            )
    return labeller


def _prose(parsed_pages: list[list[Leaf]], rng: random.Random) -> list[str]:
    unique_texts = dict.fromkeys(
        leaf.text for leaves in parsed_pages for leaf in leaves if not leaf.linked
    )
    words = " ".join(unique_texts).replace(MAIN_TEXT_MARK, "").split()
    padding_range = range(_MIN_PROSE_WORDS - len(words))
    return words + [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in padding_range
    ]


def _label_synthetic_page(page: str) -> LabelledPage:
    leaves = parse_leaves(page)
    labels = [float(leaf.text.endswith(MAIN_TEXT_MARK)) for leaf in leaves]
    return [
        replace(leaf, text=leaf.text[:-1]) if label else leaf
        for leaf, label in zip(leaves, labels)
    ], labels


def _label_from_markup(leaves: list[Leaf]) -> LabelledPage:
    """Derive weak labels from semantic markup.

    Leaves in navigation, aside, footer or hidden elements are boilerplate. If an ``<article>`` is the headline's
    parent, leaves outside any article are boilerplate too, and its plain ``<h1>`` and ``<p>`` children are main text
    provided that less than half of their text is link text. All other leaves are unlabelled.
    """
    articles = {
        leaf.element.parent
        for leaf in leaves
        if leaf.element.tag == "h1" and not leaf.linked
    }
    articles = {element for element in articles if element.tag == "article"}

    def label_leaf(leaf: Leaf) -> float:
        element = leaf.element
        if leaf.path & _BOILERPLATE_LANDMARKS or (
            articles and "<article>" not in leaf.path
        ):
            return 0.0
        if element.parent in articles and element.path - element.parent.path in (
            {"<h1>"},
            {"<p>"},
        ):
            return 1.0 if 2 * leaf.linked < len(leaf.text) else np.nan
        return np.nan

    return leaves, [label_leaf(leaf) for leaf in leaves]


def _vocabulary(batches: list[Features], bag: str) -> np.ndarray:
    page_frequency = np.zeros(NUM_HASH_SLOTS, np.int64)
    for features in batches:
        bags = getattr(features, bag)
        np.add.at(
            page_frequency,
            unique_per_segment(bags.slots.copy(), bags.bounds[features.bounds])[0],
            1,
        )
    is_frequent = page_frequency >= _MIN_PAGE_FREQUENCY[bag]
    return (np.cumsum(is_frequent) * is_frequent).astype(
        np.min_scalar_type(is_frequent.sum())
    )
