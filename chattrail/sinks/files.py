"""Write many files with explicit names, which Spark's built-in writers do not support.

Executors stream each file to a hidden staging path and rename it only once it is complete. A failed or
retried task therefore publishes no partial file, and an existing file with the same name is overwritten.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, concat_ws, row_number, when

from chattrail.folders import Folder, TempFolder
from chattrail.functions.paths import escape_path


def _resolve_filesystem(folder_uri: str, staging_name: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and root path for ``folder_uri``.

    Checks for the staging folder just created by Spark to verify that both resolve to the same location.
    """
    fs, root = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    if fs.get_file_info(f"{root}/{staging_name}").type != FileType.Directory:
        raise OSError(f"{folder_uri} is not the same folder on every machine")
    return fs, root


def _write_partition(
    folder_uri: str, staging_name: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder_uri, staging_name)
    chunks = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["text"]) for batch in batches
    )
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        staged_path = f"{root}/{staging_name}/{uuid.uuid4().hex}"
        target_path = f"{root}/{path}"
        with fs.open_output_stream(staged_path) as file:
            for _, text in file_chunks:
                file.writelines((text.as_buffer(), b"\n"))
        fs.create_dir(target_path.rpartition("/")[0])
        fs.move(staged_path, target_path)
    yield from ()


def _write_through_spark(
    chunks: DataFrame, target: Folder, staging: TempFolder
) -> None:
    """Write one partition per file with Spark and rename the output. Fallback for storage PyArrow cannot access."""
    chunks.write.partitionBy("path").options(lineSep="\n", maxRecordsPerFile=0).mode(
        "append"
    ).text(staging.path)
    staged_files = staging.file_sizes()
    target.rename(
        (
            f"{staging.name}/{name}",
            unquote(name.partition("/")[0].removeprefix("path=")),
        )
        for name in staged_files
    )


def write_files(chunks: DataFrame, folder: str, header: Column | str = "") -> None:
    """Write one file per relative ``path``: ``header``, then each row's ``text`` and a newline, in ``position`` order.

    Each row should contain many lines. Tasks commit their own files on any storage that PyArrow can access,
    such as a shared mount, HDFS or S3.
    """
    target = Folder(chunks.sparkSession, folder)
    staging = TempFolder(chunks.sparkSession, folder, "_drafts")
    is_first_chunk = (
        row_number().over(Window.partitionBy("path").orderBy("position")) == 1
    )
    sorted_df = (
        chunks.withColumn("path", escape_path(col("path")))
        .repartition("path")
        .withColumn("text", concat_ws("", when(is_first_chunk, header), "text"))
        .sortWithinPartitions("path", "position")
        .select("path", "text")
    )
    try:
        _resolve_filesystem(target.ascii_uri, staging.name)
    except (OSError, pa.ArrowException):
        _write_through_spark(sorted_df, target, staging)
    else:
        binary_df = sorted_df.withColumn("text", col("text").cast("binary"))
        binary_df.mapInArrow(
            partial(_write_partition, target.ascii_uri, staging.name), binary_df.schema
        ).collect()
    staging.remove()
