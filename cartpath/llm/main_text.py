"""Extract the main text of web pages by classifying their flattened HTML blocks with a decision tree.

Each block is classified using the word count and link density of the block and its two neighbours
(Kohlschütter et al., "Boilerplate Detection using Shallow Text Features", WSDM 2010). These features cannot
distinguish a user comment or a long advert from a paragraph, so markup features are included as well. The tree
is trained on a small set of labelled pages and evaluated as a column expression, with no shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    get,
    inline,
    length,
    lit,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cartpath.llm.batches import slice_batches, sanitize_text
from cartpath.llm.html_blocks import blocks_of
from cartpath.sources.literals import create_local_dataframe

MAX_TRAINING_BLOCKS = 100_000
BLOCK_SEPARATOR = "\n\n"

_BLOCKS_SCHEMA = "array<struct<text string, n_words int, link_density double, is_heading boolean, is_paragraph boolean, zone int>>"

# Prefix that labels a block as main text in the example pages.
_MAIN_TEXT_MARKER = "¶"


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are plain booleans, where True means main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def example_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of synthetic pages in common layouts, with `html` and `main_text` columns."""
    source = (
        resources.files(__package__)
        .joinpath("data/labelled_pages.html")
        .read_text(encoding="utf-8")
    )
    rows = []
    for page in source.split("<!DOCTYPE html>")[1:]:
        main_texts = (
            block.text[1:]
            for block in blocks_of(page)
            if block.text.startswith(_MAIN_TEXT_MARKER)
        )
        rows.append(
            (page.replace(_MAIN_TEXT_MARKER, ""), BLOCK_SEPARATOR.join(main_texts))
        )
    return create_local_dataframe(
        spark, rows, "html string, main_text string"
    ).coalesce(1)


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = 6,
    min_leaf: int = 3,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Split | bool:
    """Fit a decision tree using Gini impurity on up to `max_blocks` blocks from pages with `html` and `main_text`.

    Blocks are sampled by a hash of their text and position. With no training blocks, the tree keeps every block.
    """
    pages = _with_blocks(
        labelled_pages.select(sanitize_text("main_text"), sanitize_text("html"))
    )

    def build_example(block: Column, position: Column) -> Column:
        features = (
            value.cast("double").alias(name)
            for name, value in _block_features(block, position).items()
        )
        is_main = array_contains(split("main_text", BLOCK_SEPARATOR), block.text)
        return struct(
            xxhash64(block.text, position).alias("dice"),
            is_main.alias("is_main"),
            *features,
        )

    examples = pages.select(inline(transform("blocks", build_example)))
    examples = (
        examples.orderBy(*examples.columns).limit(max_blocks).drop("dice").toArrow()
    )
    columns = {name: examples[name].to_numpy() for name in examples.column_names}
    return _grow_tree(columns.pop("is_main"), columns, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Extract the main text from each row's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Blocks classified as main text are joined in page order, separated by a blank line. The text is empty if there are
    none, e.g. for null or empty HTML. Returns one row per input row, including duplicates and rows with nulls.
    Other columns are ignored.
    """
    pages = _with_blocks(pages.select("page_id", "url", sanitize_text("html")))
    main_blocks = F.filter(
        "blocks",
        lambda block, position: _predict_is_main(
            tree, _block_features(block, position)
        ),
    )
    texts = pages.select(
        "page_id", "url", array_join(main_blocks["text"], BLOCK_SEPARATOR).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with its parsed `blocks`."""
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            blocks = pa.array(
                list(map(blocks_of, batch["html"].to_pylist())), arrow_type
            )
            yield batch.drop_columns("html").append_column("blocks", blocks)

    return pages.mapInArrow(
        parse_blocks,
        pages.drop("html").withColumn("blocks", lit(None).cast(_BLOCKS_SCHEMA)).schema,
    )


def _block_features(block: Column, position: Column) -> dict[str, Column]:
    """Build feature columns for the block at `position` in `blocks`. Features of a missing neighbour default to 0."""
    features = {
        name: block[name]
        for name in ("zone", "link_density", "n_words", "is_paragraph", "is_heading")
    }
    for prefix, neighbour in (
        ("previous", get("blocks", position - 1)),
        ("next", get("blocks", position + 1)),
    ):
        features |= {
            f"{prefix}_{name}": coalesce(neighbour[name], lit(0))
            for name in ("n_words", "link_density")
        }
    return features


def _predict_is_main(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature].cast("double") <= tree.threshold
    return when(is_left, _predict_is_main(tree.at_most, features)).otherwise(
        _predict_is_main(tree.above, features)
    )


def _grow_tree(
    is_main: np.ndarray, features: Mapping[str, np.ndarray], depth: int, min_leaf: int
) -> Split | bool:
    """Build the tree recursively. Tied splits prefer the earlier feature, and tied leaves predict main text."""
    n_blocks = len(is_main)
    n_main = int(is_main.sum())
    best_split = None
    best_impurity = _weighted_gini_impurity(n_main, max(n_blocks, 1)) - 1e-9
    for name, values in features.items() if depth else ():
        order = np.argsort(values)
        n_left = np.flatnonzero(np.diff(values[order])) + 1
        n_left = n_left[(n_left >= min_leaf) & (n_left <= n_blocks - min_leaf)]
        n_main_left = np.cumsum(is_main[order])[n_left - 1]
        impurities = _weighted_gini_impurity(
            n_main_left, n_left
        ) + _weighted_gini_impurity(n_main - n_main_left, n_blocks - n_left)
        if impurities.min(initial=best_impurity) < best_impurity:
            split_index = n_left[impurities.argmin()]
            best_impurity = impurities.min() - 1e-9
            best_split = name, float(
                values[order[split_index - 1 : split_index + 1]].mean()
            )
    if best_split is None:
        return 2 * n_main >= n_blocks
    is_left = features[best_split[0]] <= best_split[1]
    left, right = (
        _grow_tree(
            is_main[mask],
            {name: values[mask] for name, values in features.items()},
            depth - 1,
            min_leaf,
        )
        for mask in (is_left, ~is_left)
    )
    return left if left == right else Split(*best_split, left, right)


def _weighted_gini_impurity(n_main, n_blocks):
    """Return the Gini impurity weighted by the number of blocks."""
    return n_main * (n_blocks - n_main) / n_blocks
