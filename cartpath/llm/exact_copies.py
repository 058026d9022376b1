"""Streaming exact deduplication for a corpus that arrives in incremental deliveries.

Spark's keyed state, stored in RocksDB with no expiry, holds one small entry per digest: the id of the first
document with that digest, which permanently identifies its duplicate group, and the location of its content.
A later document with the same digest is a duplicate candidate. It joins the group only after a byte-for-byte
comparison with the stored content, so a hash collision can never merge different texts.

Texts are duplicates if they are identical after removing ASCII whitespace.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substring,
    unhex,
)

from cartpath.llm.survivors import filter_and_deduplicate
from cartpath.operators.joins import (
    null_safe_join,
    materialize_lookup,
    salted_join,
    union_by_name,
)
from cartpath.session import ROCKSDB_STATE_STORE_CONF, changed_settings
from cartpath.sources import files
from cartpath.sources.inputs import stream_parquet
from cartpath.sources.scratch import (
    Workspace,
    read_in_session,
    create_scratch_folder,
    get_shared_folder,
)

# Location of a document's content: its delivery number and its slot (row id) within that delivery.
_POSITION_COLUMNS = ("delivery", "slot")

# Duplicates share a state entry and a `variant`, which is null unless their bytes differ from that entry's content.
_DUPLICATE_GROUP_KEY = ("first_delivery", "first_slot", "variant")

# Each delivery is a separate streaming run, so executors need not keep the state store loaded between runs.
_STATE_STORE_CONF = {
    **ROCKSDB_STATE_STORE_CONF,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def normalise_text(text: Column) -> Column:
    """Remove ASCII whitespace and cast to binary for comparison. Null is treated as empty."""
    normalised = coalesce(text, lit(""))
    for whitespace in " \t\n\v\f\r":
        normalised = replace(normalised, lit(whitespace), lit(""))
    return normalised.cast("binary")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` using a temporary `CopyIndex`, preserving all columns."""
    spark = docs.sparkSession
    with files.temporary_folder(
        spark, get_shared_folder(spark), "cartpath-copies"
    ) as folder:
        index = CopyIndex(spark, folder)
        index.add(docs.select("doc_id", "text"))
        return filter_and_deduplicate(
            docs,
            index.verdicts(),
            doc_id=col("doc_id"),
            n_chars=_n_chars(),
            text_sha256=_sha256(),
        )


def _n_chars() -> Column:
    return coalesce(length("text"), lit(0))


def _sha256() -> Column:
    return sha2(normalise_text(col("text")), 256)


class CopyIndex:
    """An index of all ingested documents and their duplicate groups, persisted in `folder` across restarts.

    Every row is a separate document, including repeated rows and rows with a null `doc_id`. Null, empty and blank
    texts are equal. Extra columns of any name are stored with the row and must be the same in every delivery.
    The state is keyed by the first `digest_bytes` bytes of the SHA-256 hash. A shorter digest gives smaller state
    and more collisions, but never changes the result. Only one application may write to a folder at a time, and
    `digest_bytes` must stay the same for that folder.
    """

    def __init__(self, spark: SparkSession, folder: str, digest_bytes: int = 32):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.digest_bytes = digest_bytes

    @classmethod
    def of(cls, docs: DataFrame) -> "CopyIndex":
        """Build an index from a single delivery, in a scratch folder that lasts as long as the application."""
        index = cls(
            docs.sparkSession, create_scratch_folder(docs.sparkSession, "copies")
        )
        index.add(docs)
        return index

    def add(self, docs: DataFrame) -> None:
        """Atomically write a delivery of rows with `doc_id` and `text`, then process all pending deliveries."""
        delivery_id = len(
            files.list_matching_names(self.spark, f"{self.folder}/content/delivery-*")
        )
        content_df = docs.select(
            lit(delivery_id).alias("delivery"),
            monotonically_increasing_id().alias("slot"),
            "doc_id",
            _n_chars().alias("n_chars"),
            unhex(_sha256()).alias("sha256"),
            struct("*").alias("row"),
        )
        staging_path = f"{self.folder}/content/unfinished-{uuid.uuid4().hex}"
        content_df.write.parquet(staging_path)
        files.move(self.spark, staging_path, self._delivery(delivery_id))
        self.catch_up()

    def catch_up(self) -> None:
        """Process stored deliveries that are not yet reflected in the streaming state, e.g. after a crash."""
        schema = self.spark.read.parquet(self._delivery(0)).schema
        incoming_df = stream_parquet(self.spark, self._delivery("*"), schema).select(
            *_POSITION_COLUMNS,
            "doc_id",
            "n_chars",
            "sha256",
            substring("sha256", 1, self.digest_bytes).alias("digest"),
            col("_metadata.file_name").alias("file"),
        )
        # Deliveries arrive in order, so a digest's minimum position never changes once it is in the state.
        state_df = incoming_df.groupBy("digest").agg(
            F.min(struct(*_POSITION_COLUMNS, "file", "doc_id")).alias("first"),
            count("*").alias("n_seen"),
        )
        writer = (
            union_by_name((incoming_df, state_df))
            .writeStream.outputMode("update")
            .foreachBatch(self._classify)
            .option("checkpointLocation", f"{self.folder}/state")
            .trigger(availableNow=True)
        )
        with changed_settings(self.spark, _STATE_STORE_CONF):
            query = writer.start()
        query.awaitTermination()

    def verdicts(self) -> DataFrame:
        """Return one deduplication result per document. Each duplicate group keeps the row with the most code
        points, breaking ties by smallest `doc_id` (nulls last), then by arrival order.

          keep_id, kept   id of the retained row, and whether this row is the retained one
          group_size      number of rows in the duplicate group
          text_sha256     SHA-256 of the normalised text
          class_id        id of the group's first document to arrive; unlike `keep_id`, stable across deliveries
          n_chars         number of code points in the original text
        """
        return self._verdicts().drop(*_POSITION_COLUMNS)

    def kept(self) -> DataFrame:
        """Return the deduplicated rows with all their original columns."""
        duplicates_df = materialize_lookup(
            self._verdicts().filter(~col("kept")).select(*_POSITION_COLUMNS)
        )
        return (
            self.spark.read.parquet(self._delivery("*"))
            .join(duplicates_df, list(_POSITION_COLUMNS), "left_anti")
            .select("row.*")
        )

    def _delivery(self, delivery_id: int | str) -> str:
        return f"{self.folder}/content/delivery-{delivery_id}"

    def _verdicts(self) -> DataFrame:
        members_df = self.spark.read.parquet(f"{self.folder}/classes/batch-*")
        sort_key = struct(
            -col("n_chars"), col("doc_id").isNull(), "doc_id", *_POSITION_COLUMNS
        )
        groups_df = members_df.groupBy(*_DUPLICATE_GROUP_KEY).agg(
            F.min(sort_key).alias("keeper"),
            F.min(struct(*_POSITION_COLUMNS, "doc_id"))["doc_id"].alias("class_id"),
            count("*").alias("group_size"),
        )
        return salted_join(members_df, groups_df, _DUPLICATE_GROUP_KEY, "slot").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (
                (col("keeper.delivery") == col("delivery"))
                & (col("keeper.slot") == col("slot"))
            ).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "class_id",
            "n_chars",
            *_POSITION_COLUMNS,
        )

    def _classify(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write each new document's duplicate group. The micro-batch also holds the state entry for each digest."""
        with Workspace() as workspace:
            # The state only advances when the batch is evaluated, so materialise it even if Spark is replaying it.
            batch_df = workspace.write(
                batch_df.filter(col("first").isNull() | (col("n_seen") > 1))
            )
            output_path = f"{self.folder}/classes/batch-{batch_id}"
            if files.list_matching_names(self.spark, output_path):
                return
            batch_df = read_in_session(batch_df, self.spark)
            incoming_df = batch_df.filter(col("first").isNull()).drop("first", "n_seen")
            state_df = batch_df.filter(col("first").isNotNull()).select(
                "digest",
                *(
                    col(f"first.{name}").alias(f"first_{name}")
                    for name in (*_POSITION_COLUMNS, "file")
                ),
            )
            incoming_df = salted_join(
                incoming_df, state_df, ["digest"], "slot", "left"
            ).drop("digest")
            first_position_exprs = {
                f"first_{name}": coalesce(f"first_{name}", name)
                for name in _POSITION_COLUMNS
            }
            incoming_df = workspace.write(incoming_df.withColumns(first_position_exprs))
            candidates_df = incoming_df.filter(
                expr("delivery != first_delivery or slot != first_slot")
            )
            collisions_df = materialize_lookup(
                self._variants(candidates_df, workspace), workspace
            )
            staging_path = f"{self.folder}/classes/unfinished-{uuid.uuid4().hex}"
            null_safe_join(incoming_df, collisions_df, _POSITION_COLUMNS, "left").drop(
                "file", "first_file"
            ).write.parquet(staging_path)
            files.move(self.spark, staging_path, output_path)

    def _variants(self, candidates_df: DataFrame, workspace: Workspace) -> DataFrame:
        """Return the position and bytes of candidates that differ from their digest's first document (collisions).

        Only files that contain a candidate or one of those first documents are read.
        """
        first_position_cols = [f"first_{name}" for name in _POSITION_COLUMNS]
        originals_df = candidates_df.select(
            *first_position_cols,
            *(
                col(f"first_{name}").alias(name)
                for name in (*_POSITION_COLUMNS, "file")
            ),
        ).distinct()
        lookup_df = candidates_df.select(*originals_df.columns).unionByName(
            originals_df
        )
        source_files = lookup_df.select("delivery", "file").distinct().collect()
        paths = [
            f"{self._delivery(delivery_id)}/{name}"
            for delivery_id, name in source_files
        ] or [self._delivery(0)]
        content_df = self.spark.read.parquet(*paths).select(
            *_POSITION_COLUMNS, col("row.text").alias("text")
        )
        fetched_df = content_df.join(
            materialize_lookup(lookup_df.drop("file"), workspace),
            list(_POSITION_COLUMNS),
        )
        fetched_df = workspace.write(
            fetched_df.select(
                *_POSITION_COLUMNS,
                *first_position_cols,
                normalise_text(col("text")).alias("variant"),
            )
        )
        is_first = expr("delivery = first_delivery and slot = first_slot")
        expected_df = fetched_df.filter(is_first).select(
            *first_position_cols, col("variant").alias("expected")
        )
        comparison_df = salted_join(
            fetched_df.filter(~is_first), expected_df, first_position_cols, "slot"
        )
        return comparison_df.filter(col("variant") != col("expected")).select(
            *_POSITION_COLUMNS, "variant"
        )
