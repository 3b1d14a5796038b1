"""Binary file I/O using Spark's built-in readers and writers.

This supports any file system that Spark can access, and a retried or lost task leaves no partial
or duplicate files.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.sources.files import Location
from deskwatch.sources.scratch import releasing_shuffles


def write_files(
    records: DataFrame, folder: Location, terminator: str, records_per_file: int
) -> None:
    """Write each row's binary ``content``, followed by ``terminator``, to a new folder."""
    # The text writer copies a string's bytes verbatim, even if they are not valid UTF-8.
    writer = records.select(F.col("content").cast("string")).write
    with releasing_shuffles(folder.spark):
        writer.options(maxRecordsPerFile=records_per_file).text(
            folder.path, "none", terminator
        )


def read_files(folder: Location) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of files in ``folder``, each under 2 GB."""
    return _scan(folder, "binaryFile").select("path", "content")


def read_file_chunks(folder: Location, separator: str) -> DataFrame:
    """Like ``read_files``, but decompress ``.gz`` files of any size and split on ``separator``.

    Gzip is not splittable, so one task receives all chunks of a file in order.
    ``reassemble_files`` joins them back together within that task.
    """
    path = F.col("_metadata.file_path")
    whole_files = _scan(folder, "binaryFile").filter(~path.endswith(".gz"))
    gzip_chunks = _scan(folder, "text", pathGlobFilter="*.gz", lineSep=separator)
    gzip_chunks = gzip_chunks.select(path, F.col("value").cast("binary"))
    return whole_files.select(path.alias("path"), "content").union(gzip_chunks)


def reassemble_files(
    batches: Iterable[pa.RecordBatch], separator: str
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each path in a ``read_file_chunks`` partition with a stream of the file's bytes."""

    def iter_chunks(rows: Iterable[tuple]) -> Iterator[bytes]:
        for i, (_, content) in enumerate(rows):
            if i:
                yield separator.encode()
            yield content

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    return (
        (path, iter_chunks(file_rows))
        for path, file_rows in groupby(rows, itemgetter(0))
    )


def _scan(folder: Location, file_format: str, **options: str) -> DataFrame:
    reader = folder.spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False
    )
    return reader.load(folder.pattern, file_format, **options)
