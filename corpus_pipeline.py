"""Convert raw documents to token IDs: quality filtering, exact and near deduplication, language mixing, tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the training data for its model. All stages but the last
return rows of `docs` with every column preserved, including any extra ones. Empty input produces empty output.

Each stage applies `SMALL_BATCH_CONF` to the session and leaves it set, because its result is evaluated lazily.
`run` restores the original settings.
"""

from pyspark.sql import DataFrame, SparkSession

from cartpath.llm import byte_pairs, mixing, queries, site_quality
from cartpath.llm.exact_copies import drop_exact_duplicates
from cartpath.llm.jaccard import JaccardJoin
from cartpath.session import changed_settings
from cartpath.sources.scratch import Workspace, materialize

# Spark's default batch sizes suit narrow rows. With full documents, the JVM and Python would each hold several 30 MB copies.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates are kept or dropped together."""
    _use_small_batches(spark)
    return site_quality.filter_by_quality(
        docs,
        queries.train_quality_classifier(spark, sf_dir),
        **queries.document_sites()
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and treating null as empty. Keep the longest text, then the smallest ID."""
    _use_small_batches(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Rows with no words or a null ID are never matched."""
    _use_small_batches(spark)
    return JaccardJoin().keep_one_of_each(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target language proportions, preserving the total token count. Texts without words pass through."""
    _use_small_batches(spark)
    mixture = mixing.fit_mixture(
        docs, queries.train_language_classifier(spark, sf_dir), queries.LANGUAGE_WEIGHTS
    )
    return mixing.resample(docs, mixture)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` for every row, including duplicates. Null or empty text yields no tokens."""
    _use_small_batches(spark)
    return byte_pairs.encode(docs, queries.load_bpe_vocabulary(spark)).selectExpr(
        "*", "bigint(size(ids)) as n_tokens"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_languages),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage to read."""
    *cleaning_stages, (_, last_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = ()
    with changed_settings(spark, SMALL_BATCH_CONF), Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.write(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = (docs,)
        return materialize(last_stage(spark, docs, sf_dir))


def _use_small_batches(spark: SparkSession) -> None:
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)
