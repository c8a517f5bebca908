"""Main-text extraction from web pages using a tree-structured conditional random field (CRF).

Each DOM node is labelled as main content or boilerplate. Its markup and text determine its unary
score, and a pairwise potential links it to its parent. Sum-product inference propagates context,
so short lines in a long article score higher and prose in a sidebar scores lower.
"""

from __future__ import annotations

import re
from contextlib import suppress
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadledger.llm.dom import TEXT_NODE, Nodes
from leadledger.llm.random_fields import Forest, RandomField
from leadledger.llm.tasks import map_texts, utf8

BLOCK_SEPARATOR = "\n\n"

# Tags and attribute keywords grouped by typical role. Each group's weight is learned in training.
_TAG_GROUPS = (
    "article main",
    "nav menu",
    "header",
    "footer",
    "aside dialog",
    "form fieldset button",
    "h1",
    "h2 h3 h4 h5 h6",
    "p blockquote pre",
    "ul ol dl li dd dt",
    "table tr td th",
    "body",
    TEXT_NODE,
)
_HINT_GROUPS = (
    "article body content entry main post story text",
    "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "bottom contentinfo copyright foot footer header legal masthead top topbar",
    "aside complementary popular recommended related share side sidebar social widget",
    "alert banner consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "ad ads advert advertisement adverts promo sponsor sponsored",
    "comment comments discussion replies reply responses",
)
_GROUP_OF_TAG = {tag: n for n, tags in enumerate(_TAG_GROUPS) for tag in tags.split()}
_GROUP_OF_HINT = {
    word: n
    for n, words in enumerate(_HINT_GROUPS, len(_TAG_GROUPS))
    for word in words.split()
}
_NUM_FLAGS = len(_TAG_GROUPS) + len(_HINT_GROUPS) + 1
_HINT_ATTRIBUTES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN = re.compile(
    r"""(?:^|\s)hidden\s*(?:$|=|\s[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class PageTrees:
    """DOM trees for a batch of pages, with one feature row per node."""

    def __init__(self, pages: list[bytes]) -> None:
        nodes = Nodes()
        for html in pages:
            nodes.add_page(html.decode(errors="replace"))
        self.texts = nodes.texts
        self.sizes = np.fromiter(map(len, nodes.texts), np.int64)
        parents = np.array(nodes.parents, np.int64)
        depths = np.array(nodes.depths, np.int64)
        self.forest = Forest(parents, depths, (self.sizes > 0).astype(np.int64))
        self.offsets = np.append(self.forest.roots, len(parents))
        flags = np.fromiter(map(_element_flags, nodes.tags, nodes.attributes), np.int64)
        self.features = self._features(flags, np.array(nodes.link_sizes, np.int64))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in reversed(self.forest.levels):
            np.add.at(totals, self.forest.parents[level], totals[level])
        return totals

    def _features(self, flags: np.ndarray, link_sizes: np.ndarray) -> np.ndarray:
        parents = self.forest.parents
        is_leaf = self.sizes > 0
        ancestor_flags = np.zeros_like(flags)
        for level in self.forest.levels:
            ancestor_flags[level] = (
                ancestor_flags[parents[level]] | flags[parents[level]]
            )
        text_size, link_size, leaf_count = map(
            self.subtree_sums, (self.sizes, link_sizes, is_leaf)
        )
        roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        text_offset = np.cumsum(self.sizes) - self.sizes
        text_offset = text_offset - text_offset[roots]
        page_size = np.maximum(text_size[roots], 1)
        in_article = ancestor_flags >> _GROUP_OF_TAG["article"] & 1
        flag_features = flags[:, None] >> np.arange(_NUM_FLAGS) & 1
        derived_features = [
            np.ones(len(flags)),
            text_size == 0,
            np.minimum(np.log1p(text_size / np.maximum(leaf_count, 1)), 6) / 3,
            link_size / np.maximum(text_size, 1),
            (text_size - link_size) / page_size,
            text_offset == 0,
            text_offset + text_size == page_size,
            self.subtree_sums(flag_features[:, _GROUP_OF_TAG["h1"]]) > 0,
            in_article,
            in_article * flag_features[:, _GROUP_OF_TAG["header"]],
        ]
        return np.column_stack([flag_features, *derived_features])


def train_extractor(
    labelled_pages: DataFrame,
    *,
    max_pages: int = 600,
    max_page_bytes: int = 1 << 17,
    html_column: str = "html",
    text_column: str = "text",
) -> RandomField:
    """Fit the model on a bounded sample of pages whose main text is known.

    A leaf is labelled as content if it matches the next block of the main text, and an element if
    any descendant leaf is content. Rows with a null page or text are ignored, and duplicate rows
    count once. With no training rows, the model predicts no content.

    Args:
        max_pages: Maximum sample size. Pages are sampled deterministically by hash.
        max_page_bytes: Pages whose HTML and text together exceed this size are not sampled.
    """
    html = F.col(html_column).cast("binary")
    text = F.col(text_column).cast("binary")
    eligible_pages = labelled_pages.filter(
        F.length(html) + F.length(text) <= max_page_bytes
    ).select(
        html.alias("html"), text.alias("text"), F.xxhash64(html, text).alias("draw")
    )
    # Every task sends its own top-N candidates, so sample hashes to avoid transferring whole pages.
    sampled_hashes = eligible_pages.select("draw").orderBy("draw").limit(max_pages)
    sample = eligible_pages.join(
        F.broadcast(sampled_hashes), "draw", "left_semi"
    ).limit(max_pages)
    examples = sorted({(bytes(row.html), bytes(row.text)) for row in sample.collect()})
    trees = PageTrees([html for html, _ in examples])
    is_content = np.zeros(len(trees.texts), bool)
    for (_, main_text), (start, end) in zip(
        examples, pairwise(trees.offsets), strict=True
    ):
        blocks = main_text.decode(errors="replace").split(BLOCK_SEPARATOR)
        for block in (" ".join(words) for words in map(str.split, blocks) if words):
            with suppress(ValueError):
                start = trees.texts.index(block, start, end) + 1
                is_content[start - 1] = True
    labels = trees.subtree_sums(is_content) > 0
    return RandomField.fit(
        trees.forest, trees.features, labels, edge_kinds=2, ridge=0.1
    )


def extract_main_text(
    pages: DataFrame,
    model: RandomField,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Extract text blocks with a content probability above 0.5, in one scan without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order, separated by a blank line. A null or empty page yields an empty string. Pages
    are never truncated by length or depth. Each input row produces one output row, regardless of
    its id and URL.

    Returns:
        A DataFrame with ``page_id``, ``url`` and ``text``.
    """

    def extract_batch(batch: pa.Array) -> dict[str, pa.Array]:
        trees = PageTrees(batch.to_pylist())
        is_content = model.marginals(trees.forest, trees.features) > 0.5
        content_nodes = np.flatnonzero(is_content & (trees.sizes > 0))
        blocks = [trees.texts[node] for node in content_nodes]
        by_page = (
            blocks[a:b]
            for a, b in pairwise(np.searchsorted(content_nodes, trees.offsets))
        )
        return {"text": pa.array(map(BLOCK_SEPARATOR.join, by_page), pa.string())}

    rows = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        utf8(html_column),
    )
    return map_texts(rows, extract_batch, "text string")


@lru_cache(maxsize=1 << 12)
def _element_flags(tag: str, attributes: str) -> int:
    """Return a bitmask of the element's tag group, class/id/role hint groups and hidden state."""
    words = _WORD.findall(" ".join(_HINT_ATTRIBUTES.findall(attributes)))
    groups = {
        _GROUP_OF_TAG.get(tag),
        *(_GROUP_OF_HINT.get(word.lower()) for word in words),
    }
    if _HIDDEN.search(attributes):
        groups.add(_NUM_FLAGS - 1)
    return sum(1 << group for group in groups if group is not None)
