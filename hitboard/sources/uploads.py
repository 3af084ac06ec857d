"""Write log files to shared storage from an uploads table or from download URLs.

Executors write the files through ``pyarrow.fs``. Each is written to a hidden temporary file and then
renamed, so readers and retried tasks never see a partial file. Names that Spark would skip or wrongly
treat as compressed, or that would allow path traversal, are escaped; ``read_lines`` restores them.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote, urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    url_encode,
    when,
)

from hitboard import filesystem
from hitboard.sources.log_files import ESCAPED_NAME_PREFIX

# Spark skips names that start with a dot or an underscore. Hadoop can't open names containing a colon, and
# it infers a compression codec from many extensions, of which only ``.gz`` denotes a compressed log.
_OTHER_CODECS = "bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_"
_READABLE_NAME = rf"^(?!{ESCAPED_NAME_PREFIX})(?![^/]*\.(?!gz\z)(?i:{_OTHER_CODECS})\z)[^._/:][^/:]*\z"
# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_SHARED_SCHEMES = ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
_DOWNLOAD_TIMEOUT_SECONDS = 120


def write_uploads(uploads_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to the file ``file_name``, byte for byte."""
    _write_files(
        uploads_df.select("file_name", "content"),
        output_dir,
        lambda row, target: target.write(row.content),
    )


def download(spark: SparkSession, urls: Sequence[str], output_dir: str) -> None:
    """Download files over FTP or HTTP, one task per file, naming each after its URL's last path segment."""
    file_names = [unquote(urlsplit(url).path.rpartition("/")[2]) for url in urls]
    if len(set(file_names)) < len(file_names):
        raise ValueError("two download addresses end in the same file name")

    def download_file(row: Row, target: pa.NativeFile) -> None:
        with urlopen(row.address, timeout=_DOWNLOAD_TIMEOUT_SECONDS) as response:
            shutil.copyfileobj(response, target)
            if target.tell() < int(response.headers.get("Content-Length", 0)):
                raise OSError(f"the download of {row.file_name} broke off")

    downloads_df = spark.createDataFrame(
        pa.table({"file_name": file_names, "address": list(urls)})
    )
    _write_files(downloads_df.repartition(len(file_names)), output_dir, download_file)


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its ``pyarrow.fs`` equivalent."""
    scheme, colon, rest = hadoop_uri.partition(":")
    if scheme not in (*_SHARED_SCHEMES, *_ARROW_SCHEMES):
        raise ValueError(
            f"log files can't be written to {hadoop_uri}: Arrow has no file system for {scheme!r}"
        )
    return _ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def _write_files(
    df: DataFrame,
    output_dir: str,
    write_content: Callable[[Row, pa.NativeFile], object],
) -> None:
    uri = to_arrow_uri(filesystem.make_folder(df.sparkSession, output_dir))

    def write_rows(rows: Iterator[Row]) -> None:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for row in rows:
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            with arrow_fs.open_output_stream(temp_path, compression=None) as target:
                write_content(row, target)
            arrow_fs.move(temp_path, f"{root}/{row.file_name}")

    name = col("file_name")
    escaped = concat(
        lit(ESCAPED_NAME_PREFIX), replace(url_encode(name), lit("."), lit("%2E"))
    )
    escaped = regexp_replace(escaped, r"%2Egz\z", ".gz")
    df.withColumn(
        "file_name", when(name.rlike(_READABLE_NAME), name).otherwise(escaped)
    ).foreachPartition(write_rows)
