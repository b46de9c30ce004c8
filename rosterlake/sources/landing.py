"""Landing zone for fetched documents, stored one per file as ``<run_id>/<response_id>.json``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import repeat
from urllib.parse import quote, urlencode, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_extract,
)

from rosterlake.sources.paths import StoragePath

_FILE_PATH_PATTERN = r"/(-?[0-9]+)/(-?[0-9]+)\.json$"
_TASKS_PER_CORE = 4
_MAX_CONCURRENT_WRITES = 16

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(spark: SparkSession, hadoop_uri: str) -> str:
    """Convert a Hadoop URI to an Arrow URI, including the session's S3 endpoint and region.

    Credentials are not forwarded: Arrow resolves them from each executor's environment or role.
    """
    scheme, _, rest = quote(hadoop_uri, safe=":/@").partition(":")
    uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    if not uri.startswith("s3:"):
        return uri
    get_hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration().get
    endpoint = get_hadoop_conf("fs.s3a.endpoint", "")
    parsed_endpoint = urlsplit(endpoint if "//" in endpoint else f"//{endpoint}")
    options = {
        "scheme": parsed_endpoint.scheme,
        "endpoint_override": parsed_endpoint.netloc,
        "region": get_hadoop_conf("fs.s3a.endpoint.region", ""),
    }
    query = urlencode({name: value for name, value in options.items() if value})
    return f"{uri}?{query}" if query else uri


def write_landing(responses_df: DataFrame, folder: str) -> int:
    """Write each distinct response with a non-empty body to its own file and return the count.

    Spark's writers do not allow custom file names, so executors write the files concurrently
    through Arrow's file system API. Each file is staged and renamed once complete, and existing
    files are skipped (but still counted), so task retries and reruns are idempotent.
    """
    root = StoragePath(responses_df.sparkSession, folder)
    root.make_folder()
    uri = to_arrow_uri(responses_df.sparkSession, root.qualified())

    # Both nested functions are pickled by value, so executors do not need this library installed.
    def write_file(file_system: FileSystem, path: str, body: pa.StringScalar) -> None:
        if not file_system.get_file_info(path).is_file:
            staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(staging_path) as file:
                file.write(body.as_buffer())
            file_system.move(staging_path, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
            for batch in batches:
                for run_id in batch["run_id"].unique():
                    file_system.create_dir(f"{base_path}/{run_id}")
                paths = map(
                    "{}/{}/{}.json".format, repeat(base_path), batch[0], batch[1]
                )
                results = list(
                    pool.map(partial(write_file, file_system), paths, batch["body"])
                )
                yield pa.record_batch({"files": [len(results)]})

    documents_df = (
        responses_df.filter("body != ''")
        .select("run_id", "response_id", "body")
        .dropDuplicates(["response_id"])
    )
    file_count = (
        documents_df.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
    )
    return file_count or 0


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read each landed file as a single row, regardless of its content or line count.

    Columns: ``response_id`` and ``run_id`` (parsed from the file's ``path``), ``landed_at``
    (modification time in UTC) and ``payload`` (file content as text).
    """
    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    # Coalesce because Spark's 4 MB file open cost would create one task per 32 small files.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = _TASKS_PER_CORE * max(
        spark.sparkContext.defaultParallelism, shuffle_partitions
    )
    landed_micros = "unix_micros(modificationTime)"
    return files_df.coalesce(num_tasks).select(
        regexp_extract("path", _FILE_PATH_PATTERN, 2)
        .try_cast("bigint")
        .alias("response_id"),
        regexp_extract("path", _FILE_PATH_PATTERN, 1)
        .try_cast("bigint")
        .alias("run_id"),
        "path",
        expr(
            f"timestampadd(MICROSECOND, {landed_micros}, TIMESTAMP_NTZ '1970') AS landed_at"
        ),
        col("content").cast("string").alias("payload"),
    )


def read_landed_responses(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read landed files as HTTP 200 responses from ``source``, as input to the extraction job."""
    files_df = read_landing(spark, folder)
    invalid_path_error = raise_error(
        concat(lit("Not named <run_id>/<response_id>.json: "), "path")
    )
    return files_df.select(
        coalesce("response_id", invalid_path_error).alias("response_id"),
        coalesce("run_id", invalid_path_error).alias("run_id"),
        lit(source).alias("source"),
        col("landed_at").alias("fetched_at"),
        lit(200).alias("status"),
        col("payload").alias("body"),
    )
