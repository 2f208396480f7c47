"""Helpers for reading a corpus, assigning document keys and materializing intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumecast.operators.skew import MAX_BROADCAST_ROWS, join_lookup
from plumecast.sources.files import materialize
from plumecast.sources.tables import read_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
KEY_TYPE = "STRUCT<doc_id: BIGINT, variant: BIGINT>"

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_COPY = 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a size."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_BYTES)


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return one row per document: a unique, sortable key ``doc``, its ``text``, and the input ``row`` as a struct.

    The ids alone are checked for duplicates first. Only if there are any are the texts hashed and shuffled to
    distinguish duplicate rows from distinct documents that share an id.
    """
    use_small_batches(docs.sparkSession)
    has_unique_ids = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    variant = (
        F.lit(0).cast("bigint") if has_unique_ids else F.xxhash64(sanitized_text())
    )
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), variant.alias("variant")
    )
    keyed_docs = docs.select(
        key.alias("doc"), sanitized_text().alias("text"), F.struct("*").alias("row")
    )
    return keyed_docs if has_unique_ids else keyed_docs.dropDuplicates(["doc"])


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing any existing columns of the same name."""
    use_small_batches(docs.sparkSession)
    field_names = docs.select(struct_col).schema[0].dataType.names
    other_cols = [
        F.col(f"`{name}`") for name in docs.columns if name.lower() not in field_names
    ]
    return docs.select(
        F.struct(*other_cols).alias("row"), struct_col.alias("result")
    ).select("row.*", "result.*")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory and clean up its shuffle files, which retries no longer need."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow rows and broadcast it if small, to avoid shuffling the other join side."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_texts(
    df: DataFrame, texts: DataFrame, key: str, rows_per_copy: int = ROWS_PER_COPY
) -> DataFrame:
    """Join texts of any length, one per key, onto a materialized DataFrame, salting the join key to handle skew.

    Each text is replicated once per ``rows_per_copy`` matching rows, which are distributed across the copies by hash.
    """
    copy_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_copy).alias("n_copies")
    )
    hot_keys = stored(copy_counts.filter("n_copies > 1"))
    n_copies = F.coalesce("n_copies", F.lit(1))
    salt = F.pmod(F.xxhash64(*df.columns), n_copies)
    all_salts = F.explode(F.sequence(F.lit(0), n_copies - 1))
    salted = join_lookup(df, hot_keys, [key], "left").withColumn("copy_no", salt)
    replicated = texts.join(broadcast_if_small(hot_keys), key, "left").withColumn(
        "copy_no", all_salts
    )
    return salted.join(replicated, [key, "copy_no"]).drop("copy_no", "n_copies")


def sample_by_hash(df: DataFrame, max_rows: int, hash_col: Column) -> DataFrame:
    """Sample the rows of a materialized table with the lowest 64-bit hashes, pre-filtering locally by a threshold."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(max_rows)
    )
