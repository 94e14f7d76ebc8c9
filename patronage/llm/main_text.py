"""Main text extraction from web pages with a tree-structured conditional random field (CRF).

Each node of a page is labelled as boilerplate, a wrapper around the article, the article root, or content inside it.
Node features give a score per state, and learned pairwise potentials link a child's state to its parent's. Sum-product
message passing propagates context up and down the tree, so a one-word paragraph is kept when its siblings identify
their parent as an article, and a long comment is dropped because of its enclosing section.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.batches import (
    SLICE_BYTES,
    lengths_to_offsets,
    compute_columns,
    find_run_offsets,
)
from patronage.llm.columns import text_or_empty
from patronage.llm.learning import AdaGrad
from patronage.llm.page_tree import Node, parse_page

_BOILERPLATE, _WRAPPER, _ARTICLE, _CONTENT = _STATES = range(4)
_LANDMARK_TAGS = frozenset(
    "article aside dialog footer form header main menu nav".split()
)
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
_SHORT_TEXT_CHARS = 120
# Minimum number of pages a feature must occur in. This filters out auto-generated class names.
_MIN_PAGES = 3
_PAGES_PER_STEP = 16


@dataclass(frozen=True)
class PageModel:
    """Feature-to-column mapping, per-state feature log weights, and parent-to-child log potentials."""

    columns: dict[str, int]
    weights: np.ndarray
    potentials: np.ndarray


def fit(
    labelled: DataFrame,
    *,
    html_col: str = "html",
    text_col: str = "text",
    max_rows: int = 2000,
    max_chars: int = 100_000,
    epochs: int = 8,
) -> PageModel:
    """Train a model on pages labelled with their main text, one block per line.

    The sample is capped at ``max_rows`` pages, selected by hash from those of at most ``max_chars`` characters.
    """
    examples = labelled.select(
        text_or_empty(html_col).alias("html"), text_or_empty(text_col).alias("text")
    )
    eligible = examples.filter(
        F.greatest(F.length("html"), F.length("text")) <= max_chars
    )
    sample = eligible.orderBy(F.xxhash64("html", "text")).take(max_rows)
    if not sample:
        raise ValueError("There is no labelled page to learn from.")
    pages = [parse_page(row.html) for row in sample]
    features = [_extract_features(nodes) for nodes in pages]
    states = [
        _derive_state_labels(nodes, row.text) for nodes, row in zip(pages, sample)
    ]

    doc_freq = Counter(
        name for page in features for name in set(chain.from_iterable(page))
    )
    columns = {
        name: column
        for column, name in enumerate(
            sorted(name for name in doc_freq if doc_freq[name] >= _MIN_PAGES)
        )
    }
    model = PageModel(
        columns,
        np.zeros((len(_STATES), len(columns))),
        np.zeros((len(_STATES), len(_STATES))),
    )
    batch_slices = [
        slice(start, start + _PAGES_PER_STEP)
        for start in range(0, len(pages), _PAGES_PER_STEP)
    ]
    batches = [
        (_Forest(pages[batch], features[batch], columns), np.concatenate(states[batch]))
        for batch in batch_slices
    ]

    weight_optimizer = AdaGrad(model.weights, 0.5)
    potential_optimizer = AdaGrad(model.potentials, 1.0)
    for forest, true_states in batches * epochs:
        marginals, expected_counts = forest.marginals(model)
        targets = np.eye(len(_STATES))[true_states]
        has_parent = forest.depths > 0
        weight_optimizer.ascend_columns(
            forest.columns, (targets - marginals).T[:, forest.nodes]
        )
        potential_optimizer.ascend(
            targets[forest.parents[has_parent]].T @ targets[has_parent]
            - expected_counts
        )
    return model


def extract_main_text(
    pages: DataFrame,
    model: PageModel,
    *,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns plus the page's main ``text`` for every row, including duplicates.

    The text consists of the blocks with a content probability above 0.5, in document order and one per line, with
    character references decoded and whitespace collapsed. A line break element ends a block. Pages are never truncated,
    whatever their length or depth. A null page gives an empty string. A ``keep`` column named ``text`` is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> list[pa.Array]:
        trees = [parse_page(html) for html in htmls.to_pylist()]
        forest = _Forest(
            trees, [_extract_features(nodes) for nodes in trees], model.columns
        )
        is_content = forest.marginals(model)[0][:, _CONTENT] > 0.5
        texts = [
            "\n".join(
                nodes[idx].text
                for idx in np.flatnonzero(is_content[start:end])
                if nodes[idx].text
            )
            for nodes, (start, end) in zip(trees, pairwise(forest.bounds))
        ]
        return [pa.array(texts, pa.string())]

    return compute_columns(
        pages,
        text_or_empty(html_col),
        keep,
        "text string",
        extract_batch,
        SLICE_BYTES // 8,
    )


def compute_tree_marginals(
    scores: np.ndarray, potentials: np.ndarray, parents: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product on a forest, level by level, and return node marginals and expected parent-child state counts.

    ``scores`` has a row of log potentials for each node. Roots have depth 0, and their parent is ignored.
    """
    order = np.argsort(depths, kind="stable")
    roots, *levels = (
        order[start:end] for start, end in pairwise(find_run_offsets(depths[order]))
    )
    edge_factors = np.exp(potentials - potentials.max())
    log_beliefs = scores.copy()
    subtree_beliefs = np.empty_like(scores)
    upward = np.empty_like(scores)
    marginals = np.empty_like(scores)
    for level in [*reversed(levels), roots]:
        subtree_beliefs[level] = np.exp(
            log_beliefs[level] - log_beliefs[level].max(axis=1, keepdims=True)
        )
        if level is not roots:
            upward[level] = subtree_beliefs[level] @ edge_factors.T
            np.add.at(log_beliefs, parents[level], np.log(upward[level]))

    marginals[roots] = subtree_beliefs[roots] / subtree_beliefs[roots].sum(
        axis=1, keepdims=True
    )
    expected_counts = np.zeros_like(edge_factors)
    for level in levels:
        downward = marginals[parents[level]] / upward[level]
        marginals[level] = subtree_beliefs[level] * (downward @ edge_factors)
        expected_counts += edge_factors * (downward.T @ subtree_beliefs[level])
    return marginals, expected_counts


class _Forest:
    """The nodes of a batch of pages as flat arrays. Feature ``columns[i]`` belongs to node ``nodes[i]``."""

    def __init__(
        self,
        pages: list[list[Node]],
        features: list[list[list[str]]],
        columns: dict[str, int],
    ):
        self.bounds = lengths_to_offsets([len(nodes) for nodes in pages])
        self.depths = np.array([node.depth for nodes in pages for node in nodes])
        self.parents = np.array([node.parent for nodes in pages for node in nodes])
        self.parents += np.repeat(self.bounds[:-1], np.diff(self.bounds))
        node_features = list(chain.from_iterable(features))
        feature_idx = np.array(
            [columns.get(name, -1) for names in node_features for name in names]
        )
        self.nodes = np.repeat(
            np.arange(len(node_features)), [len(names) for names in node_features]
        )[feature_idx >= 0]
        self.columns = feature_idx[feature_idx >= 0]

    def marginals(self, model: PageModel) -> tuple[np.ndarray, np.ndarray]:
        scores = [
            np.bincount(self.nodes, weights[self.columns], len(self.depths))
            for weights in model.weights
        ]
        return compute_tree_marginals(
            np.stack(scores, axis=1).astype(float),
            model.potentials,
            self.parents,
            self.depths,
        )


def _extract_features(nodes: list[Node]) -> list[list[str]]:
    """Extract features for each node: tag, names, text size, link density, ancestor markers and page position."""
    non_link_chars = [0] * len(nodes)
    for node in nodes:
        if node.text:
            container = (
                nodes[node.parent].parent if node.tag in _TEXT_TAGS else node.parent
            )
            non_link_chars[container] += node.chars - node.link_chars
    headline = next(
        (node for node in nodes if node.tag == "h1" and node.chars > node.link_chars),
        None,
    )
    content_positions = _get_relative_positions(
        nodes, non_link_chars.index(max(non_link_chars))
    )
    headline_positions = (
        _get_relative_positions(nodes, headline.parent)
        if headline
        else ["none"] * len(nodes)
    )

    features = []
    contexts = []
    page_chars = max(nodes[0].chars, 1)
    for idx, node in enumerate(nodes):
        inner_context, outer_context = contexts[node.parent] if idx else ((), ())
        markers = (
            [*node.names, f"<{node.tag}>"]
            if node.tag in _LANDMARK_TAGS and not node.text
            else node.names
        )
        # On the headline's ancestors, a name such as "has-sidebar" describes the whole page, so it is a separate feature.
        if headline_positions[idx] in ("at", "around"):
            markers = [f"outer {marker}" for marker in markers]
        contexts.append(
            ([f"in {marker}" for marker in markers], inner_context)
            if markers
            else (inner_context, outer_context)
        )
        node_type = "text" if node.text else "element"
        link_density_bin = -(-3 * node.link_chars // max(node.chars, 1))
        node_features = [
            f"{node_type} {node.tag}",
            f"{node_type} links {link_density_bin}",
            f"place {content_positions[idx]} {headline_positions[idx]}",
            *markers,
        ]
        node_features.append(
            f"{node_type} share {4 * node.chars // page_chars}"
            if node.chars
            else "no text"
        )
        if len(node.text) > _SHORT_TEXT_CHARS:
            node_features.append("long text")
        elif node.text:
            node_features += [
                f"opens with {node.text.lower().split()[:2]}",
                f"copyright {'©' in node.text}",
            ]
        features.append([*node_features, *inner_context, *outer_context])
    return features


def _get_relative_positions(nodes: list[Node], target: int) -> list[str]:
    """Return the position of each node relative to the ``target`` element."""
    end = next(
        (
            idx
            for idx in range(target + 1, len(nodes))
            if nodes[idx].depth <= nodes[target].depth
        ),
        len(nodes),
    )
    positions = (
        ["before"] * target
        + ["at"]
        + ["inside"] * (end - target - 1)
        + ["after"] * (len(nodes) - end)
    )
    while target:
        target = nodes[target].parent
        positions[target] = "around"
    return positions


def _derive_state_labels(nodes: list[Node], text: str) -> np.ndarray:
    """Derive node states from the ground-truth main text. The article root is the deepest container holding all of it."""
    leaves = [idx for idx, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in text.split("\n")]
    match_counts = np.zeros(len(nodes), np.int64)
    for match in SequenceMatcher(
        None, [nodes[idx].text for idx in leaves], lines, autojunk=False
    ).get_matching_blocks():
        match_counts[leaves[match.a : match.a + match.size]] = 1
    for idx in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[idx].parent] += match_counts[idx]

    states = np.where(match_counts > 0, _CONTENT, _BOILERPLATE)
    if match_counts[0]:
        common_ancestors = np.flatnonzero(match_counts == match_counts[0])
        *wrappers, root = (
            idx
            for idx in common_ancestors
            if not nodes[idx].text and nodes[idx].tag not in _TEXT_TAGS
        )
        states[wrappers], states[root] = _WRAPPER, _ARTICLE
    return states
