"""Input tables, stored at ``<data_dir>/<name>.parquet`` as a file or directory and read with a declared schema.

A pipeline can also publish one of its tables under an input table name. Its output directory then serves as ``data_dir``.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.functions.sql import with_columns
from plumecast.operators.features import FEATURES
from plumecast.operators.fingerprints import data_version
from plumecast.operators.skew import join_lookup
from plumecast.session import limit_partition_bytes
from plumecast.settings import CHANNELS, ROW_KEY, STATION, UNASSIGNED_SITE
from plumecast.sources.files import Location
from plumecast.sources.store import MissingTableError, Table, Workspace


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} DOUBLE" for name in names)


SCHEMAS = {
    "readings": f"""reading_id BIGINT, station_id BIGINT, site_id BIGINT, ts TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, {_double_columns_ddl(CHANNELS)}""",
    "raw_files": "file_id BIGINT, station_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content STRING",
    "feature_rows": f"station_id BIGINT, site_id BIGINT, ts TIMESTAMP_NTZ, {_double_columns_ddl(FEATURES)}, label DOUBLE",
    "forecast_log": """forecast_id BIGINT, station_id BIGINT, site_id BIGINT, model_version STRING,
        base_ts TIMESTAMP_NTZ, target_ts TIMESTAMP_NTZ, issued_at TIMESTAMP_NTZ, forecast DOUBLE""",
    "score_requests": "request_id BIGINT, station_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, body STRING",
    "sensor_messages": "message_id BIGINT, station_id BIGINT, received_at TIMESTAMP_NTZ, payload STRING",
    "request_log": """call_id BIGINT, instance_id BIGINT, booted_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ,
        http_method STRING, endpoint STRING, status_code INT, latency_ms DOUBLE""",
    "service_log": "line_id BIGINT, instance_id BIGINT, line_text STRING",
    "model_runs": """run_id BIGINT, experiment_id BIGINT, site_id BIGINT, started_at TIMESTAMP_NTZ, algorithm STRING,
        params STRING, data_version STRING, mae_train DOUBLE, mae_validation DOUBLE, rmse_validation DOUBLE,
        train_seconds DOUBLE""",
    "model_versions": f"""version_no BIGINT, algorithm STRING, registered_at TIMESTAMP_NTZ, intercept DOUBLE,
        {_double_columns_ddl(f"w_{feature}" for feature in FEATURES)}""",
}

# Minimum bytes per scan task. A table of whole documents has so few rows that it is a single Parquet row group.
MIN_SPLIT_BYTES = 4 << 20
ROW_GROUP_BYTES = 128 << 20
DOCUMENT_TABLES = ("raw_files", "score_requests")

# At Spark's default split size, one partition of these tables would hold millions of rows.
SENSOR_TABLES = ("readings", "feature_rows")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _locate_table(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, Location]:
    path = table_path(data_dir, name)
    location = Location(spark, path)
    if not location.exists():
        raise MissingTableError(
            f"The input table '{name}' is missing: there is nothing at {path}"
        )
    if name in SENSOR_TABLES:
        limit_partition_bytes(spark, location.size())
    return path, location


def _repartition_if_small(df: DataFrame, name: str, location: Location) -> DataFrame:
    cores = df.sparkSession.sparkContext.defaultParallelism
    bytes_per_task = ROW_GROUP_BYTES if name in DOCUMENT_TABLES else MIN_SPLIT_BYTES
    return (
        df.repartition(cores)
        if location.is_file() and location.size() < cores * bytes_per_task
        else df
    )


def publish_table(workspace: Workspace, name: str, table: Table) -> None:
    """Publish a workspace table, keyed by station and timestamp, as the input table ``name``.

    Only a pointer is written. Each row's site is looked up in the workspace's ``stations`` table on read.
    """
    pointer = {"folder": table.path.removeprefix(f"{workspace.root}/")}
    workspace.table(f"published/{name}", "json").replace(
        create_local_df(workspace.spark, [pointer], "folder STRING")
    )


def read_published(workspace: Workspace, name: str) -> DataFrame:
    pointer = workspace.table(f"published/{name}", "json")
    df = workspace.keyed_table(pointer.read().first()["folder"], ROW_KEY).read()
    df = join_lookup(df, workspace.table("stations").read(), STATION, "left").fillna(
        {"site_id": UNASSIGNED_SITE}
    )
    if name == "readings":
        # There is one row per hour, so no reading supersedes another and the IDs need not be ordered.
        df = with_columns(
            df,
            reading_id=f"xxhash64({', '.join(ROW_KEY)})",
            received_at="coalesce(received_at, ts)",
        )
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def get_listing_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Fingerprint an input table from its file paths, sizes and modification times, without opening the files."""
    files = spark.read.load(
        _locate_table(spark, data_dir, name)[0], "binaryFile", recursiveFileLookup=True
    )
    return data_version(files.select("path", "length", "modificationTime"))


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    use_stored_schema: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema, or with its stored schema for schema validation jobs.

    Jobs with expensive per-row work pass ``spread``: a single file too small to give every core a split is then
    repartitioned across all cores. Larger tables are never shuffled for this.
    """
    source_path = Location(spark, table_path(data_dir, name))
    pointer_path = Location(spark, f"{data_dir}/published/{name}")
    if not source_path.exists() and pointer_path.exists():
        return read_published(Workspace(spark, str(data_dir).rstrip("/")), name)
    path, location = _locate_table(spark, data_dir, name)
    df = spark.read.load(
        path, "parquet", None if use_stored_schema else SCHEMAS.get(name)
    )
    return _repartition_if_small(df, name, location) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    path, location = _locate_table(spark, data_dir, name)
    if location.is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    df = spark.readStream.load(path, "parquet", SCHEMAS[name], **options)
    return _repartition_if_small(df, name, location) if spread else df


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a local relation from a few Python records, such as model weights or log entries."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
