"""Join and union helpers that avoid cross joins and unbounded broadcasts."""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from cartpath.functions.numbers import ColumnOrName
from cartpath.sources.scratch import Workspace, materialize, materialize_with_totals

# Broadcast size limit, and the estimated overhead per row on top of its values.
MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 48

# A key sets one bit in each word of one Bloom filter row. This many keys per row gives a 0.1% false positive rate.
_BLOOM_WORDS_PER_ROW = 8
_KEYS_PER_BLOOM_ROW = 32
_BYTES_PER_BLOOM_ROW = _BYTES_PER_ROW + 8 * (1 + _BLOOM_WORDS_PER_ROW)


class BloomFilter:
    """Splits a large table, without a shuffle, into rows that may match a set of keys and rows that cannot.

    `hashes` has one column, the value of `hash_expr` for each of the `n_keys` keys. The filter is broadcast and capped
    at `MAX_BROADCAST_BYTES`; beyond that, more keys only raise the false positive rate. Rows with the same key always
    fall on the same side of the split.
    """

    def __init__(
        self,
        hashes: DataFrame,
        n_keys: int,
        hash_expr: Column,
        workspace: Workspace | None = None,
    ):
        n_rows = max(
            1,
            min(
                n_keys // _KEYS_PER_BLOOM_ROW,
                MAX_BROADCAST_BYTES // _BYTES_PER_BLOOM_ROW,
            ),
        )
        row_index = f"pmod(xxhash64(_hash), {n_rows})"
        bits = {
            f"_word_{n}": f"int(shiftright(_hash, {6 * n}) & 63)"
            for n in range(_BLOOM_WORDS_PER_ROW)
        }
        words = (
            expr(f"bit_or(shiftleft(1L, {bit})) as {word}")
            for word, bit in bits.items()
        )
        table = (
            hashes.toDF("_hash").groupBy(expr(row_index).alias("_place")).agg(*words)
        )
        self._table = broadcast(
            workspace.write(table) if workspace else materialize(table)
        )
        self._hashed = hash_expr
        bit_checks = (f"getbit({word}, {bit}) = 1" for word, bit in bits.items())
        self._passes = expr(" and ".join((f"{row_index} = _place", *bit_checks)))

    def candidates(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return self._joined(df, "left_anti")

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        return (
            df.withColumn("_hash", self._hashed)
            .join(self._table, self._passes, how)
            .drop("_hash")
        )


class KeyFilter:
    """Exact, null-safe filter of a much larger table by the keys of `df`, which is materialized as `rows`.

    The size of the keys is measured on write. If they fit in `MAX_BROADCAST_BYTES` they are broadcast, so the larger
    table is not shuffled; otherwise only its rows that pass a `BloomFilter` of the keys are shuffled. Extra keyword
    arguments are aggregates, whose results are stored in `totals`.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        workspace: Workspace | None = None,
        **totals: Column,
    ):
        self._key, self._workspace = key, workspace
        self.rows, self.totals, self._fits = _materialize_with_stats(
            df, key, workspace, totals
        )
        self._keys = (
            broadcast(self.rows.select(*key)) if self._fits else self.rows.select(*key)
        )

    def matching(self, df: DataFrame) -> DataFrame:
        return null_safe_join(
            self._sieve.candidates(df) if self._sieve else df,
            self._keys,
            self._key,
            "left_semi",
        )

    def others(self, df: DataFrame) -> DataFrame:
        if not self._sieve:
            return null_safe_join(df, self._keys, self._key, "left_anti")
        false_positives = null_safe_join(
            self._sieve.candidates(df), self._keys, self._key, "left_anti"
        )
        return self._sieve.others(df).unionByName(false_positives)

    def absent_from(self, large_df: DataFrame) -> DataFrame:
        """Return the rows of `self.rows` whose key is not in `large_df`.

        If the keys are too large to broadcast, `large_df` is pre-filtered with the Bloom filter and its remaining keys
        then filter `self.rows`, so that neither side is fully shuffled.
        """
        keys = large_df.select(*self._key)
        if not self._sieve:
            return null_safe_join(
                self.rows, self.matching(keys), self._key, "left_anti"
            )
        return KeyFilter(
            self._sieve.candidates(keys), self._key, self._workspace
        ).others(self.rows)

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        if self._fits or MAX_BROADCAST_BYTES < _BYTES_PER_BLOOM_ROW:
            return None
        # Cast first, because equal numbers of different types can hash differently.
        hash_expr = xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in self._keys.dtypes)
        )
        return BloomFilter(
            self.rows.select(hash_expr), self.rows.count(), hash_expr, self._workspace
        )


class SkewAwareLookup:
    """Materialized lookup table, one row per key, for joining to a much larger table that may be heavily skewed.

    As in `KeyFilter`, its size is measured on write and it is broadcast if it fits. Otherwise the join is salted.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        workspace: Workspace | None = None,
        **totals: Column,
    ):
        self._key = key
        self.rows, self.totals, self._fits = _materialize_with_stats(
            df, df.columns, workspace, totals
        )

    def joined_to(self, df: DataFrame, spread: ColumnOrName) -> DataFrame:
        if self._fits:
            return null_safe_join(df, broadcast(self.rows), self._key, "inner")
        return salted_join(df, self.rows, self._key, spread)


def materialize_lookup(df: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Materialize a lookup table with a flat schema. As in `KeyFilter`, it is broadcast if it fits."""
    table, _, can_broadcast = _materialize_with_stats(df, df.columns, workspace, {})
    return broadcast(table) if can_broadcast else table


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def merge_on_key(*tables: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Merge tables that have one row per `key` (or a single row) and disjoint non-key columns."""
    unioned = union_by_name(tables)
    return unioned.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in key)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on `key` using null-safe equality. The result keeps the key columns of `left`."""
    aliases = {name: f"_other_{name}" for name in key}
    join_condition = expr(
        " and ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Run a salted `null_safe_join` of a possibly skewed `df` with a `lookup` that has one row per key.

    A salt derived from `spread` distributes each key across all partitions, and each `lookup` row is replicated
    only for the salts in use. `df` is read twice, so it should be materialized.
    """
    n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(spread), lit(n_salts)))
    salted_lookup = null_safe_join(
        salted.select(*key, "_salt").distinct(), lookup, key, "inner"
    )
    return null_safe_join(salted, salted_lookup, (*key, "_salt"), how).drop("_salt")


def _materialize_with_stats(
    df: DataFrame,
    columns: Sequence[str],
    workspace: Workspace | None,
    totals: dict[str, Column],
) -> tuple[DataFrame, dict, bool]:
    """Materialize `df` and return it, its totals, and whether `columns` are small enough to broadcast."""
    size_exprs = (
        (
            f"8 + ifnull(octet_length(`{name}`), 0)"
            if dtype in ("string", "binary")
            else "8"
        )
        for name, dtype in df.dtypes
        if name in columns
    )
    write = workspace.write_with_totals if workspace else materialize_with_totals
    table, totals = write(
        df, n_bytes=expr(f"sum({_BYTES_PER_ROW}L + {' + '.join(size_exprs)})"), **totals
    )
    return table, totals, (totals["n_bytes"] or 0) <= MAX_BROADCAST_BYTES
