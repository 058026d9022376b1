"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

Candidate pairs of distinct sets are found by searching a `CountTree`, then verified against the actual shingles.
A corpus does not fit in one tree, so sets are first partitioned into cells such that any similar pair shares a cell:

1. Exact deduplication: identical sets are linked directly and reduced to one representative.
2. Pruning: a set with too many shingles unique to it cannot reach the threshold, and is dropped.
3. Prefix filtering: with shingles ordered from rare to common, similar sets must share a prefix shingle (Bayardo
   et al., WWW 2007). A set is assigned to the cell of each prefix shingle. That cell is the first set containing the
   shingle, so near-duplicates share a few cells rather than one per shingle, and boilerplate falls outside the prefix.
4. Blocking: large cells are split into blocks of bounded size, and each task compares two blocks.

Only ASCII letters are lowercased. A text shorter than one shingle yields a single shingle of all its words.
Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartpath.llm.batches import (
    list_array,
    factorize,
    lengths_to_offsets,
    row_sums,
    slice_batches,
    gather_spans,
    sanitize_text,
    flatten_list_array,
    split_words,
)
from cartpath.llm.count_tree import CountTree, count_vectors
from cartpath.llm.survivors import filter_and_deduplicate
from cartpath.operators.components import connected_components
from cartpath.operators.joins import materialize_lookup, salted_join
from cartpath.session import changed_settings
from cartpath.sources.scratch import Workspace, materialize

_LINK_FIELDS = ("doc_id", "other_id", "n_shared", "n_union")

# Each step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A text that is null or has no words yields an empty set and is never linked. Rows with a null id are never
    linked either. Rows that share an id are compared individually, and all their links are attributed to that id.
    Other columns are ignored. `sets_per_block` and `shingles_per_block` are approximate limits on block size;
    neither affects the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    sets_per_block: int = 512
    shingles_per_block: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must lie between 1 and 100"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        Documents already known to be connected are not compared, so the cost is linear in the size of a near-duplicate
        cluster. The first pass compares each block with itself and with its cell's first set. The second pass compares
        only the sets still outside their cell's largest component with the other blocks.
        """
        with changed_settings(
            docs.sparkSession, _SHUFFLE_CLEANUP_CONF
        ), Workspace() as workspace:
            membership = self._membership(docs, workspace)
            sets = self._possibly_linked(docs, membership, workspace)
            members, totals = self._cell_members(sets, workspace)
            exact_links = membership.select("doc_id", col("set_id").alias("other_id"))
            links = self._links(_partition_by_block(members), sets, every_pair=False)
            components = connected_components(
                exact_links.union(links.select(*exact_links.columns))
            )
            if (totals["n_blocks"] or 0) > 1:
                tasks = self._block_pairs(
                    _flag_largest_components(members, components, workspace)
                )
                links = self._links(tasks, sets, every_pair=False)
                components = connected_components(
                    components.union(links.select(*exact_links.columns))
                )
        labelled = membership.join(components, col("doc_id") == col("node"), "left")
        return labelled.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and each row's `doc_id`, `n_shingles` and `set_id`.

        A set is identified by its smallest document id. Each pair has `doc_id` < `other_id`, `n_shared` and `n_union`.
        Unlike `classes`, the output is quadratic in the size of a near-duplicate cluster.
        """
        with changed_settings(
            docs.sparkSession, _SHUFFLE_CLEANUP_CONF
        ), Workspace() as workspace:
            membership = self._membership(docs, workspace)
            sets = self._possibly_linked(docs, membership, workspace)
            members, _ = self._cell_members(sets, workspace)
            tasks = self._block_pairs(
                members.withColumns({"component": col("doc_id"), "in_core": lit(False)})
            )
            return (
                materialize(self._links(tasks, sets, every_pair=True).distinct()),
                membership,
            )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the row with the smallest id in each component and all rows with a null id.

        Ties on id are broken by the smallest text. All columns are preserved.
        """
        decisions = (
            self.classes(docs)
            .dropna()
            .withColumn("kept", col("doc_id") == col("component_id"))
        )
        return filter_and_deduplicate(docs, decisions, doc_id=col("doc_id"))

    def _shingled(
        self, docs: DataFrame, column_ddl: str, build_column: Callable[..., pa.Array]
    ) -> DataFrame:
        """Return `doc_id`, `n_shingles` and a column computed by `build_column` from each batch of shingle sets."""
        n_words = self.shingle_words
        column_name = column_ddl.split()[0]

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, offsets = shingle_sets(batch["text"], n_words)
                base_columns = {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                }
                yield pa.record_batch(
                    {**base_columns, column_name: build_column(shingles, offsets)}
                )

        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
        return texts.mapInArrow(
            shingle_batches, f"doc_id bigint, n_shingles bigint, {column_ddl}"
        )

    def _membership(self, docs: DataFrame, workspace: Workspace) -> DataFrame:
        def hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
            sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
            return pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
                pa.binary(),
            )

        rows = workspace.write(self._shingled(docs, "digest binary", hash_sets))
        digest_groups = rows.filter(col("n_shingles") > 0).groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("doc_id").alias("first"), count("*").alias("n_rows")
        )
        rows = salted_join(
            rows, digest_groups.filter(col("n_rows") > 1), ["digest"], "doc_id", "left"
        )
        set_id = when(col("doc_id").isNotNull(), coalesce("first", "doc_id"))
        return materialize(rows.select("doc_id", "n_shingles", set_id.alias("set_id")))

    def _possibly_linked(
        self, docs: DataFrame, membership: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the distinct sets that may share enough shingles to reach the threshold, each with a `node` id.

        Only shingles in part of the hash range are probed, enough to prune a typical text. All others are assumed
        to be shared, so there are no false negatives.
        """
        max_probe_hash = min(
            int((1.4 * (1 - self.min_percent / 100) - 0.5) * 2**64), 2**63 - 1
        )

        def select_probes(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
            probe_indices = np.flatnonzero(shingles <= max_probe_hash)
            return list_array(
                shingles[probe_indices], np.searchsorted(probe_indices, offsets)
            )

        is_canonical = (col("doc_id") == col("set_id")) & (col("n_shingles") > 0)
        size_aggs = F.sum("n_shingles").alias("total"), F.min(
            when(is_canonical, col("n_shingles"))
        ).alias("least")
        ids = workspace.write(membership.dropna().groupBy("doc_id").agg(*size_aggs))
        texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
        skipped_ids = materialize_lookup(
            ids.filter(col("least").isNull()).select("doc_id"), workspace
        )
        probed = self._shingled(
            texts.join(skipped_ids, "doc_id", "left_anti"),
            "probes array<bigint>",
            select_probes,
        )
        doc_freqs = probed.select("doc_id", explode("probes").alias("shingle")).groupBy(
            "shingle"
        )
        doc_freqs = doc_freqs.agg(
            count("*").alias("n_holders"), F.max("doc_id").alias("doc_id")
        )
        unshared = (
            doc_freqs.filter(col("n_holders") == 1)
            .groupBy("doc_id")
            .agg(count("*").alias("n_private"))
        )

        max_overlap = col("total") - coalesce("n_private", lit(0))
        candidates = ids.join(unshared, "doc_id", "left").filter(
            100 * max_overlap >= self.min_percent * col("least")
        )
        texts = texts.join(
            materialize_lookup(candidates.select("doc_id"), workspace),
            "doc_id",
            "left_semi",
        )
        sets = self._shingled(texts, "shingles array<bigint>", list_array)
        return workspace.write(sets.withColumn("node", monotonically_increasing_id()))

    def _cell_members(
        self, sets: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, dict]:
        """Return the members of each multi-set `cell` with its `first_node` and `n_blocks`, and the max `n_blocks`."""
        postings = sets.select("node", explode("shingles").alias("shingle"))
        doc_freqs = postings.groupBy("shingle").agg(
            count("*").alias("n_holders"), F.min("node").alias("cell")
        )
        # Materialize so the join is a plain shuffle join, where Spark can split partitions skewed by common shingles.
        shared_shingles = workspace.write(doc_freqs.filter(col("n_holders") > 1))
        runs = (
            postings.join(shared_shingles, "shingle")
            .groupBy("node", "n_holders", "cell")
            .count()
        )

        # If two sets' first shared shingle is in this run, their overlap is at most the size of this and later runs.
        suffix_window = Window.partitionBy("node").orderBy(
            desc("n_holders"), desc("cell")
        )
        runs = runs.withColumn("n_left", F.sum("count").over(suffix_window)).join(
            sets.drop("shingles"), "node"
        )
        members = runs.filter(
            100 * col("n_left") >= self.min_percent * col("n_shingles")
        )
        members = workspace.write(
            members.select("cell", "node", "doc_id", "n_shingles").distinct()
        )

        cells = members.groupBy("cell").agg(
            F.min("node").alias("first_node"),
            F.max("node").alias("last_node"),
            self._n_blocks().alias("n_blocks"),
        )
        cells = cells.filter(col("first_node") != col("last_node")).drop("last_node")
        return workspace.write_with_totals(
            salted_join(members, cells, ["cell"], "node"), n_blocks=F.max("n_blocks")
        )

    def _n_blocks(self, condition: Column | None = None) -> Column:
        """Build an aggregate for the number of blocks the sets need, optionally filtered by `condition`."""
        fraction = greatest(
            lit(1 / self.sets_per_block), col("n_shingles") / self.shingles_per_block
        )
        fraction = least(fraction, lit(1.0))
        return ceil(
            F.sum(
                fraction
                if condition is None
                else when(condition, fraction).otherwise(0)
            )
        )

    def _block_pairs(self, members: DataFrame) -> DataFrame:
        """Replicate each member to one task per block it is compared with, skipping pairs of `in_core` blocks."""
        in_core = col("in_core")
        n_blocks = self._n_blocks(~in_core).alias("n_out"), self._n_blocks(
            in_core
        ).alias("n_in")
        cells = members.groupBy("cell").agg(*n_blocks)
        members = salted_join(members, cells.filter(col("n_out") > 0), ["cell"], "node")
        n_out = col("n_out")
        n_in = col("n_in")
        node_hash = xxhash64("node")
        block = when(in_core, n_out + pmod(node_hash, n_in)).otherwise(
            pmod(node_hash, n_out)
        )
        other_blocks = sequence(
            lit(0).cast("bigint"), when(in_core, n_out).otherwise(n_out + n_in) - 1
        )
        tasks = members.select(
            "cell",
            "node",
            "component",
            block.alias("own"),
            explode(other_blocks).alias("other"),
        )
        return tasks.select(
            "node",
            "component",
            "cell",
            least("own", "other").alias("indexed_block"),
            greatest("own", "other").alias("query_block"),
            (col("own") <= col("other")).alias("is_indexed"),
        )

    def _links(self, tasks: DataFrame, sets: DataFrame, every_pair: bool) -> DataFrame:
        min_percent = self.min_percent

        def compare_blocks(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
            links = np.array(
                list(
                    _find_similar_pairs(
                        members, key[1] == key[2], min_percent, every_pair
                    )
                ),
                np.int64,
            )
            return pa.table(
                dict(zip(_LINK_FIELDS, links.reshape(-1, len(_LINK_FIELDS)).T))
            )

        blocks = tasks.join(sets.drop("n_shingles"), "node").groupBy(
            "cell", "indexed_block", "query_block"
        )
        return blocks.applyInArrow(
            compare_blocks, ", ".join(f"{name} bigint" for name in _LINK_FIELDS)
        )


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and their offsets."""
    words, word_offsets = split_words(pc.ascii_lower(texts))
    word_ids, vocabulary = factorize(words)
    vocabulary = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[word_ids]

    # Pad short texts to one full shingle with a sentinel hash.
    lengths = np.diff(word_offsets)
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    hashes = np.insert(hashes, np.repeat(word_offsets[1:], padding), 0)
    windows = np.zeros(max(len(hashes) - n_words + 1, 0), np.uint64)
    for position in range(n_words):
        windows += hashes[position : position + len(windows)]
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)

    sizes = np.maximum(lengths + padding - n_words + 1, 0)
    spans = zip(lengths_to_offsets(lengths + padding).tolist(), sizes.tolist())
    shingles = np.concatenate(
        [np.sort(windows[start : start + size].view(np.int64)) for start, size in spans]
    )
    offsets = lengths_to_offsets(sizes)
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[offsets < len(shingles)]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _partition_by_block(members: DataFrame) -> DataFrame:
    """Assign each member to its block's task, replicating a cell's first member to every block."""
    all_blocks = sequence(lit(0).cast("bigint"), col("n_blocks") - 1)
    own_block = array(pmod(xxhash64("node"), col("n_blocks")))
    blocks = explode(
        when(col("node") == col("first_node"), all_blocks).otherwise(own_block)
    )
    tasks = members.select(
        "node", col("doc_id").alias("component"), "cell", blocks.alias("indexed_block")
    )
    return tasks.withColumns(
        {"query_block": col("indexed_block"), "is_indexed": lit(True)}
    )


def _flag_largest_components(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return members of multi-block cells with their current `component`, flagging each cell's largest as `in_core`."""
    doc_components = components.withColumnRenamed("node", "doc_id")
    members = members.filter(col("n_blocks") > 1).join(doc_components, "doc_id", "left")
    members = workspace.write(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    sizes = members.groupBy("cell", "component").count()
    largest_components = sizes.groupBy("cell").agg(
        F.max(struct("count", "component"))["component"].alias("core")
    )
    members = salted_join(members, largest_components, ["cell"], "node")
    return workspace.write(
        members.withColumn("in_core", col("component") == col("core"))
    )


def _find_similar_pairs(
    members: pa.Table, within_block: bool, min_percent: int, every_pair: bool
) -> Iterator[tuple[int, ...]]:
    """Yield one task's similar pairs: all if `every_pair`, otherwise only enough to form the same components."""
    ids = members["doc_id"].to_pylist()
    components = members["component"].to_numpy().copy()
    if not every_pair and (components == components[0]).all():
        return
    shingles, offsets = flatten_list_array(members["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    is_indexed = members["is_indexed"].to_numpy()
    tree = CountTree(
        count_vectors(shingles, offsets), sizes, np.flatnonzero(is_indexed)
    )
    tokens, unique_shingles = factorize(shingles)
    last_query_by_token = np.full(len(unique_shingles), -1, np.int32)

    def needs_comparison(query: int, others: np.ndarray) -> np.ndarray:
        return (components[others] != components[query]) & (
            others > query if within_block else True
        )

    for query, candidates in tree.search(
        np.flatnonzero(is_indexed == within_block), min_percent, needs_comparison
    ):
        last_query_by_token[tokens[offsets[query] : offsets[query + 1]]] = query
        # Verify the most likely candidate first, since a match often lets us skip the rest.
        for others in (candidates[:1], candidates[1:]):
            if not len(others := others[needs_comparison(query, others)]):
                continue
            other_tokens, other_offsets = gather_spans(
                tokens, offsets[others], sizes[others]
            )
            n_shared = row_sums(
                last_query_by_token[other_tokens] == query, other_offsets
            )
            n_union = sizes[others] + sizes[query] - n_shared
            for other, *counts in np.column_stack([others, n_shared, n_union])[
                100 * n_shared >= min_percent * n_union
            ]:
                if components[other] != components[query]:
                    yield (*sorted((ids[query], ids[other])), *counts)
                    if not every_pair:
                        components[components == components[other]] = components[query]
