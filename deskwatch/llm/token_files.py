"""Store a corpus as Huffman-coded token ids, in files that tasks read and write in parallel.

The output directory contains:

* ``code``: a Parquet table of the code length of each token id, based on corpus-wide frequencies.
* ``frames``: the token ids, sorted by ascending ``doc_id``. Each task writes one numbered part.
* ``parts``: a Parquet table of the token count of each part.

Each file is a sequence of little-endian frames containing whole documents. A frame consists of a
header, the document ids, the document lengths, the bit offset of each token block (all three as
64-bit integers), the packed codes and a line feed. Each block can be decoded independently.
"""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskwatch.llm.arrays import lengths_to_offsets
from deskwatch.llm.binary_files import read_files, write_files
from deskwatch.llm.huffman import HuffmanCode, code_lengths
from deskwatch.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    map_rows,
    broadcast_value,
)
from deskwatch.llm.text import to_utf8_bytes
from deskwatch.llm.tokenizing import TextEncoder
from deskwatch.sources.files import Location
from deskwatch.sources.scratch import materialize, scratch_scope

_MAGIC = b"HUF1"
# Magic, part, tokens per block, token offset in the part, document count, block count, packed size.
_HEADER_FORMAT = "<4sIQQQQQ"
_FRAMES_PER_FILE = 32
_CODE_SCHEMA = "id int, bits int"
_PARTS_SCHEMA = "part int, tokens bigint"


@dataclass(frozen=True)
class Frame:
    part: int
    block_tokens: int
    start_in_part: int
    doc_ids: np.ndarray
    lengths: np.ndarray
    checkpoints: np.ndarray
    packed: bytes

    def to_bytes(self) -> bytes:
        sizes = len(self.doc_ids), len(self.checkpoints), len(self.packed)
        metadata = self.part, self.block_tokens, self.start_in_part
        index = np.concatenate([self.doc_ids, self.lengths, self.checkpoints]).astype(
            "<i8"
        )
        return (
            struct.pack(_HEADER_FORMAT, _MAGIC, *metadata, *sizes)
            + index.tobytes()
            + self.packed
        )

    @classmethod
    def all_in(cls, content: bytes) -> Iterator[Self]:
        """Parse and yield all frames in a file. Raises ValueError if the file is corrupt."""
        offset = 0
        while offset < len(content):
            body_start = offset + struct.calcsize(_HEADER_FORMAT)
            if not content.startswith(_MAGIC, offset) or body_start > len(content):
                raise ValueError(f"no frame of token ids starts at byte {offset}")
            _, *metadata, doc_count, block_count, packed_size = struct.unpack_from(
                _HEADER_FORMAT, content, offset
            )
            index = np.frombuffer(
                content, "<i8", 2 * doc_count + block_count, body_start
            )
            end = body_start + index.nbytes + packed_size
            if not content.startswith(b"\n", end):
                raise ValueError("a frame of token ids is cut short")
            index_arrays = np.split(index, [doc_count, 2 * doc_count])
            yield cls(*metadata, *index_arrays, content[end - packed_size : end])
            offset = end + 1

    def ids(self, code: HuffmanCode, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that overlap it."""
        first_block, offset = divmod(start, self.block_tokens)
        checkpoints = self.checkpoints[first_block : (end - 1) // self.block_tokens + 1]
        return code.decode(self.packed, checkpoints, self.block_tokens)[
            offset : offset + end - start
        ]


def write_token_files(
    documents: DataFrame,
    folder: Location,
    encoder: TextEncoder,
    max_code_bits: int = 20,
    block_tokens: int = 512,
    frame_tokens: int = 1 << 20,
) -> None:
    """Tokenize each document without truncation and atomically publish the result to ``folder``.

    A null or empty text is encoded as just the end token. Rows are not deduplicated, so documents
    repeated by a data mix are repeated in the output; different texts with the same id are written
    in an arbitrary but deterministic order. Rows with a null id are dropped, and other columns are
    ignored. Empty input produces a directory with no frames.

    Args:
        block_tokens: number of tokens between checkpoints.
        frame_tokens: a frame is closed at the first document boundary at or after this many tokens.
    """
    spark = documents.sparkSession
    id_type = encoder.id_type

    def write(path: str) -> None:
        target = Location(spark, path)
        tokens = materialize(
            _tokenize_documents(documents, broadcast_value(spark, encoder))
        )
        lengths = code_lengths(
            _count_ids(tokens, id_type, encoder.id_count), max_code_bits
        )
        code_table = pa.table(
            {"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)}
        )
        spark.createDataFrame(code_table, _CODE_SCHEMA).coalesce(1).write.parquet(
            (target / "code").path
        )

        sort_keys = ["doc_id", "version", "row_number"]
        sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        code = broadcast_value(spark, HuffmanCode(lengths))
        encode = partial(
            _encode_frames,
            code=code,
            id_type=id_type,
            sizes=(block_tokens, frame_tokens),
        )
        frames = map_partitions(
            sorted_tokens.select("doc_id", "ids"), encode, "content binary"
        )
        write_files(frames, target / "frames", "\n", _FRAMES_PER_FILE)

        frame_sizes = map_rows(
            read_files(target / "frames").select("content"), _frame_sizes, _PARTS_SCHEMA
        )
        parts = frame_sizes.groupBy("part").agg(F.sum("tokens").alias("tokens"))
        parts.write.parquet((target / "parts").path)

    with scratch_scope():
        folder.publish(write)


def read_token_files(
    folder: Location, min_doc_id: int | None = None, max_doc_id: int | None = None
) -> DataFrame:
    """Decode all documents, or only those with ids from ``min_doc_id`` to ``max_doc_id`` inclusive.

    Returns:
        One row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and
        ``ids`` (token ids as little-endian unsigned 32-bit integers).
    """
    spark = folder.spark
    lengths = _collect_as_array(
        spark.read.schema(_CODE_SCHEMA).parquet((folder / "code").pattern)
    )
    code = broadcast_value(spark, HuffmanCode(lengths.astype(np.uint8)))
    parts = spark.read.schema(_PARTS_SCHEMA).parquet((folder / "parts").pattern)
    part_starts = lengths_to_offsets(_collect_as_array(parts))

    def decode_frame(frame: Frame) -> Columns:
        low = 0 if min_doc_id is None else np.searchsorted(frame.doc_ids, min_doc_id)
        high = (
            len(frame.doc_ids)
            if max_doc_id is None
            else np.searchsorted(frame.doc_ids, max_doc_id, "right")
        )
        offsets = lengths_to_offsets(frame.lengths)[low : max(low, high) + 1]
        ids = frame.ids(code.value, offsets[0], offsets[-1]).astype("<u4", copy=False)
        return {
            "doc_id": frame.doc_ids[low:high],
            "start": part_starts[frame.part] + frame.start_in_part + offsets[:-1],
            "n_tokens": frame.lengths[low:high],
            "ids": [
                ids[start:end].tobytes()
                for start, end in pairwise(offsets - offsets[0])
            ],
        }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                yield from map(decode_frame, Frame.all_in(content))

    files = read_files(folder / "frames").select("content")
    return map_partitions(
        files,
        decode_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ``ids`` column of decoded documents with its unsigned CRC-32, ``ids_crc32``."""
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _tokenize_documents(documents: DataFrame, encoder: Broadcast) -> DataFrame:
    """Return packed ``ids``, plus two tiebreakers so range partitioning can split a repeated id."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "ids": encoder.value.encode(batch["text"].to_pylist()),
        }

    texts = documents.select(
        F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
    )
    tokens = map_batches(
        texts.dropna(subset="doc_id"), encode_batch, "doc_id bigint, ids binary"
    )
    return tokens.withColumns(
        {"version": F.xxhash64("ids"), "row_number": F.monotonically_increasing_id()}
    )


def _count_ids(tokens: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type)
            counts += np.bincount(ids, minlength=vocab_size)
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    counts = map_partitions(
        tokens.select("ids"), count_partition, "id int, count bigint"
    )
    return _collect_as_array(counts.groupBy("id").sum("count"))


def _collect_as_array(pairs: DataFrame) -> np.ndarray:
    """Collect (index, value) rows into a dense array. Bounded by one row per token id or part."""
    indices, values = (column.to_numpy() for column in pairs.toArrow().columns)
    array = np.zeros(indices.max(initial=0) + 1, np.int64)
    array[indices] = values
    return array


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    code: Broadcast,
    id_type: np.dtype,
    sizes: tuple[int, int],
) -> Iterator[Columns]:
    block_tokens, frame_tokens = sizes
    part, start = TaskContext.get().partitionId(), 0
    for doc_ids, contents in _group_into_frames(
        batches, frame_tokens * id_type.itemsize
    ):
        ids = np.frombuffer(b"".join(contents), id_type)
        lengths = np.array([len(content) for content in contents]) // id_type.itemsize
        packed, checkpoints = code.value.encode(ids, block_tokens)
        frame = Frame(
            part, block_tokens, start, np.array(doc_ids), lengths, checkpoints, packed
        )
        yield {"content": [frame.to_bytes()]}
        start += len(ids)


def _group_into_frames(
    batches: Iterator[pa.RecordBatch], frame_bytes: int
) -> Iterator[Sequence[tuple]]:
    documents, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, content in zip(*batch.to_pydict().values()):
            documents.append((doc_id, content))
            buffered_bytes += len(content)
            if buffered_bytes >= frame_bytes:
                yield tuple(zip(*documents))
                documents, buffered_bytes = [], 0
    if documents:
        yield tuple(zip(*documents))


def _frame_sizes(content: bytes) -> Iterator[tuple[int, int]]:
    return ((frame.part, int(frame.lengths.sum())) for frame in Frame.all_in(content))
