"""End-to-end queries that run each operator on a data directory with production parameters.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) for a subset of
the documents, and `pages` (page_id, url, html). Tokenizer files are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from cartpath.llm import (
    byte_pairs,
    lattice,
    line_labels,
    main_text,
    mixing,
    site_quality,
    token_store,
    warc,
)
from cartpath.llm.exact_copies import CopyIndex
from cartpath.llm.fitting import TextClassifier
from cartpath.llm.jaccard import JaccardJoin
from cartpath.llm.vocabularies import resolve_tokenizer_path
from cartpath.session import changed_settings
from cartpath.sources.scratch import materialize, create_scratch_folder

# Target fraction of training tokens per language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_sites() -> dict[str, Column]:
    """Return the `host` and `path` columns. Documents have no URL, so `source` and `lang` are used as proxies."""
    return {"host": col("source"), "path": col("lang")}


def train_quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return site_quality.fit_quality_classifier(docs, labels)


def train_language_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier to predict `lang`, using the documents that appear in `labels`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    domains = docs.select("doc_id", col("lang").alias("domain")).join(
        labels, "doc_id", "left_semi"
    )
    return mixing.fit_domain_classifier(docs, domains)


def load_bpe_vocabulary(spark: SparkSession) -> byte_pairs.BpeVocabulary:
    return byte_pairs.read_ranks(spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that the token distribution matches `LANGUAGE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.fit_mixture(
        docs, train_language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    ).rates.drop("fingerprint")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality from its text and site."""
    docs = read_table(spark, data_dir, "documents")
    return site_quality.score_quality(
        docs, train_quality_classifier(spark, data_dir), **document_sites()
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's probability under a subword model trained on 90% of the documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 10 == 0
    docs = read_table(spark, data_dir, "documents")
    return lattice.score_texts(
        docs, resolve_tokenizer_path("piece_bpe_32k.model"), held_out
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's BPE token ids (space-separated decimals) and decoded bytes."""
    vocabulary = load_bpe_vocabulary(spark)
    encoded = byte_pairs.encode(read_table(spark, data_dir, "documents"), vocabulary)
    digests = byte_pairs.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
    # Limit memory use: each task runs an encoding and a decoding worker at once, and each holds several batch copies.
    with changed_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}):
        return materialize(digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    tree = main_text.fit_block_tree(main_text.example_pages(spark))
    return main_text.extract_main_text(read_table(spark, data_dir, "pages"), tree)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and index the records."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(
        warc.pages_to_records(read_table(spark, data_dir, "pages")), folder
    )
    return warc.build_record_index(warc.read_archives(spark, folder))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""
    folder = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, folder, resolve_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID
    )
    return token_store.read_tokens(spark, folder, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    index = CopyIndex.of(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return index.verdicts().drop("class_id", "n_chars")


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate lines, and whether enough content remains."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return line_labels.label_lines(docs, line_labels.fit_line_crf(docs, labels))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))
