"""Main content extraction from web pages, using a graphical model over each page's DOM tree.

Each node is classified as boilerplate, a wrapper around the article, or content. Parents and children are
classified jointly, so a short paragraph is kept with its article and a long comment is dropped with its section.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import with_batch_columns
from cupel.llm.columns import text_or_empty
from cupel.llm.example_pages import generate_example_pages
from cupel.llm.page_features import describe
from cupel.llm.page_trees import Forest, parse_pages
from cupel.llm.sampling import bounded_sample
from cupel.llm.tree_model import Potentials, fit_potentials, compute_marginals

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)

_PAGES_PER_BATCH = 32


def fit_content_model(labelled_df: DataFrame, *, max_pages: int = 1_000) -> Potentials:
    """Fit a model on at most ``max_pages`` distinct rows of ``html`` and its main ``text`` (one block per line).

    Nulls are treated as empty strings. A model fitted on empty input extracts no content.
    """
    pages = labelled_df.select(
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("html", "text")
        )
    )
    return _fit_from_examples(
        [tuple(row) for row in bounded_sample(pages, max_pages).collect()] or [("", "")]
    )


@cache
def default_content_model() -> Potentials:
    """Return a model fitted on synthetic pages with varied layouts, for use when there is no labelled data."""
    return _fit_from_examples(generate_example_pages())


def extract_main_text(
    pages: DataFrame, model: Potentials, *, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks whose content probability exceeds 0.5, one per line, in page order.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends
    a block. Scripts, styles, controls and hidden elements are ignored.

    Null pages and pages without content yield an empty string. All rows are preserved, no shuffle is
    needed, and an existing ``text`` column is overwritten.
    """

    def extract_batch(batch: pa.Array) -> dict:
        return {"text": extract_main_text_batch(batch.to_pylist(), model)}

    return with_batch_columns(
        pages,
        extract_batch,
        "text string",
        F.make_valid_utf8(text_or_empty(html_column)),
    )


def extract_main_text_batch(pages: Sequence[str], model: Potentials) -> list[str]:
    """Return the main text of each page in a batch."""
    forest = parse_pages(pages)
    blocks = [[] for _ in pages]
    marginals, _ = compute_marginals(describe(forest), model)
    content_nodes = np.flatnonzero(
        (marginals[:, CONTENT] > 0.5) & (forest.characters > 0)
    )
    for page, node in zip(
        forest.pages[content_nodes].tolist(), content_nodes.tolist(), strict=True
    ):
        blocks[page].append(forest.texts[node])
    return ["\n".join(page_blocks) for page_blocks in blocks]


def _fit_from_examples(examples: Sequence[tuple[str, str]]) -> Potentials:
    batches = []
    for start in range(0, len(examples), _PAGES_PER_BATCH):
        pages, texts = zip(*examples[start : start + _PAGES_PER_BATCH], strict=True)
        forest = parse_pages(pages)
        batches.append((describe(forest), _label_node_states(forest, texts)))
    return fit_potentials(batches, len(STATES))


def _label_node_states(forest: Forest, texts: Sequence[str]) -> np.ndarray:
    """Label nodes containing main text lines as content, or as wrappers if one child element contains all lines."""
    line_counts = [
        Counter(" ".join(line.split()) for line in text.splitlines() if line.strip())
        for text in texts
    ]
    match_counts = np.zeros(len(forest.texts), np.int64)
    for node, (page, text) in enumerate(zip(forest.pages, forest.texts, strict=True)):
        if line_counts[page][text]:
            match_counts[node] = 1
            line_counts[page][text] -= 1
    for level in reversed(forest.levels()):
        np.add.at(match_counts, forest.parents[level], match_counts[level])

    states = np.where(match_counts > 0, CONTENT, BOILERPLATE)
    has_all_matches = (match_counts > 0) & (
        match_counts == match_counts[forest.depths == 0][forest.pages]
    )
    states[
        forest.parents[has_all_matches & (forest.depths > 0) & (forest.characters == 0)]
    ] = WRAPPER
    return states
