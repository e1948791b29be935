"""Main text extraction for web pages, using a minimum cut to separate content from boilerplate.

Each block of a page is a graph node. Its capacity from the source is the classifier's cost of
labelling it boilerplate, and its capacity to the sink is the cost of labelling it content. Edges
between consecutive blocks, and between blocks with the same parent, penalize differing labels. The
maximum flow then gives the minimum-cost labelling of the whole page: a single link between
paragraphs is kept, while a list of links is removed as a unit.

The classifier needs no manual labels. It is trained on pages whose markup identifies the article,
and generalizes to pages without such markup.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinclock.llm.blocks import Block
from twinclock.llm.boilerplate import (
    FURNITURE,
    INSIDE,
    OUTSIDE,
    PRIOR_WEIGHTS,
    UNMARKED,
    BlockFeatures,
    extract_block_features,
)
from twinclock.llm.expressions import null_to_empty
from twinclock.llm.frames import map_rows
from twinclock.llm.mincut import min_cut_source_side

# The log-odds that each markup class adds to a block's feature score.
MARKUP_LOG_ODDS = {FURNITURE: -20.0, OUTSIDE: -4.0, UNMARKED: 0.0, INSIDE: 3.0}

# Log-odds are scaled by this factor and rounded to integer capacities, which keeps the flow exact.
_RESOLUTION = 16
_MAX_NEWTON_STEPS = 100
_BLOCKS_TYPE = pa.list_(pa.struct({"text": pa.string(), "is_content": pa.bool_()}))


@dataclass(frozen=True)
class BlockLabeller:
    """Cost model for labelling blocks as content or boilerplate. All costs are in log-odds.

    Attributes:
        weights: each feature's contribution to the log-odds that a block is content.
        adjacency: the cost of a cut between consecutive siblings. It decreases with distance in the
            tree.
        kinship: the extra cost of a cut between a block and the previous one with the same parent.
    """

    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    adjacency: float = 1.0
    kinship: float = 0.5

    def log_odds(self, features: BlockFeatures) -> float:
        """Return the cost of labelling a block boilerplate minus that of labelling it content."""
        return MARKUP_LOG_ODDS[features.markup] + sum(
            self.weights[key] for key in features.traits
        )

    def smoothness(self, blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
        last_child = {}
        for i, block in enumerate(blocks):
            if i:
                yield i - 1, i, self.adjacency / max(block.distance - 1, 1)
            if block.owner.parent in last_child:
                yield last_child[block.owner.parent], i, self.kinship
            last_child[block.owner.parent] = i

    def label(self, html: str) -> list[tuple[str, bool]]:
        """Return ``(text, is_content)`` for each block of a page."""
        features = extract_block_features(html)
        # Disconnect explicit boilerplate, such as ads, so it cannot penalize nearby paragraphs.
        edges = [
            (a, b, round(cost * _RESOLUTION))
            for a, b, cost in self.smoothness([item.block for item in features])
            if (features[a].markup == FURNITURE) == (features[b].markup == FURNITURE)
        ]
        content = min_cut_source_side(
            [round(self.log_odds(item) * _RESOLUTION) for item in features], edges
        )
        return [(item.block.text, i in content) for i, item in enumerate(features)]


def _sample_pages(pages: DataFrame, size: int) -> DataFrame:
    """Sample the distinct pages with the smallest hashes, sorting only hashes and not the HTML."""
    hashed = pages.select(null_to_empty("html").alias("html")).withColumn(
        "lot", F.xxhash64("html")
    )
    smallest_hashes = hashed.select("lot").distinct().orderBy("lot").limit(size)
    cutoff = F.lit(smallest_hashes.agg(F.max("lot")).first()[0])
    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    return (
        hashed.where(F.col("lot") <= cutoff)
        .select("html")
        .distinct()
        .repartition(n_partitions)
    )


def _count_labelled_features(rows: Iterator[tuple]) -> Iterator[tuple]:
    counts = Counter(
        (tuple(features.traits), features.markup == INSIDE)
        for (html,) in rows
        for features in extract_block_features(html)
        if features.markup != UNMARKED
    )
    for (feature_names, is_content), count in counts.items():
        yield feature_names, is_content, count


def fit_labeller(
    pages: DataFrame, sample_pages: int = 2000, reg_param: float = 0.05
) -> BlockLabeller:
    """Fit the feature weights by logistic regression, using labels derived from the markup.

    Args:
        sample_pages: the maximum number of training pages, sampled by a hash of their ``html``.
        reg_param: the strength of L2 regularization towards ``PRIOR_WEIGHTS``. A feature found in
            no labelled block keeps its prior weight, as do all features if no block is labelled.
    """
    schema = "traits array<string>, is_content boolean, blocks long"
    partial_counts = map_rows(
        _sample_pages(pages, sample_pages), _count_labelled_features, schema
    )
    # The collected result has at most one row per feature subset and label.
    totals = sorted(
        partial_counts.groupBy("traits", "is_content").sum("blocks").collect()
    )
    if not totals:
        return BlockLabeller()
    feature_sets, labels, counts = zip(*totals)
    design = np.array(
        [[name in names for name in PRIOR_WEIGHTS] for names in feature_sets], float
    )
    sample_weights = np.array(counts) / sum(counts)
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    # Logistic loss has curvature at most 1/4, so steps using this Hessian bound never overshoot.
    hessian_bound = design.T * sample_weights @ design / 4 + reg_param * np.eye(
        len(PRIOR_WEIGHTS)
    )
    weights = prior
    for _ in range(_MAX_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-design @ weights)) - np.array(labels)
        gradient = design.T @ (sample_weights * errors) + reg_param * (weights - prior)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return BlockLabeller(dict(zip(PRIOR_WEIGHTS, weights.tolist())))


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller = BlockLabeller()
) -> DataFrame:
    """Add the main ``text`` and the ``blocks`` (``text``, ``is_content``) of each page's ``html``.

    The text is the content blocks in page order, joined by newlines. Pages of any length and depth
    are parsed in full, independently and without a shuffle, so duplicate rows get the same result.
    A null or empty page has no blocks and, like a page without an article, has empty text. Blocks
    where both labels cost the same are labelled boilerplate.
    """

    @F.arrow_udf("array<struct<text string, is_content boolean>>")
    def label_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (labeller.label(html.as_py()) for html in batch), _BLOCKS_TYPE
            )

    content = F.filter("blocks", lambda block: block["is_content"])["text"]
    with_blocks = pages.withColumn("blocks", label_blocks(null_to_empty("html")))
    return with_blocks.withColumn("text", F.array_join(content, "\n"))
