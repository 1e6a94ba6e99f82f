"""Read and write token ids as Huffman-coded binary files, in document order.

All files in a dataset share one code, built from corpus-wide token frequencies::

    <folder>/shard-000000.tokens    header, then segments of whole documents
    <folder>/segments/              Parquet index: each segment's location and global token offset

    header    "THF1", block_tokens: u32, vocab_size: u32, each id's code length: u8
    segment   n_documents: u64, per document (doc_id: i64, has_id: u8, n_tokens: i64),
              the bit offset of each block and of the end: i64, the bit stream

Integers are little-endian, and codes are packed most significant bit first. A block holds
``block_tokens`` ids and can be decoded independently from its checkpoint (bit offset). In
DataFrames, ids are packed into little-endian binary values.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, format_string, lit
from tokenizers import Tokenizer

from tillbook.llm.arrays import to_binary_array, to_byte_buffer, sizes_to_offsets
from tillbook.llm.huffman import HuffmanCode, code_lengths
from tillbook.llm.storage import prepare_output_dir, new_file, open_file, stored
from tillbook.llm.word_memo import WordTokenCache
from tillbook.llm.workers import (
    Batches,
    Columns,
    map_batches,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from tillbook.support.files import Folder
from tillbook.support.joins import attach

_MAGIC = b"THF1"
_HEADER = struct.Struct("<4sII")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SEGMENT_TOKENS = 1 << 20
_TEXT_SLICE_BYTES = 8 << 20


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_bytes: int = 2,
    by_words: bool = False,
) -> DataFrame:
    """Return doc_id and packed token ``ids``, appending ``end_id`` but no other special tokens.

    Null text is treated as empty. With ``by_words``, each distinct word is tokenized once per
    worker and cached, which is several times faster. Enable it for tokenizers that drop whitespace
    and split letters from punctuation.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = documents.select("doc_id", sanitize_text().alias("text"))
    build_tokenizer = partial(
        _build_packing_tokenizer, definition, by_words, end_id, id_bytes
    )
    tokenized_df = with_computed_columns(
        texts_df, col("text"), "ids binary", build_tokenizer, _TEXT_SLICE_BYTES
    )
    return tokenized_df.drop("text")


def write_tokens(
    tokenized_df: DataFrame,
    folder: str,
    id_bytes: int = 2,
    max_code_length: int = 18,
    block_tokens: int = 256,
    shard_tokens: int = 1 << 24,
) -> None:
    """Write rows of (doc_id, ids) to a new dataset, in shards of about ``shard_tokens`` ids.

    Rows are sorted by doc_id, nulls first, with ties broken by a checksum of their ids. Null
    ``ids`` are treated as empty, and empty input produces an empty dataset. The segment index is
    written last, so a partially written dataset can't be read.
    """
    output_uri = prepare_output_dir(tokenized_df.sparkSession, folder)
    staged_df = stored(
        tokenized_df.selectExpr(
            "bigint(doc_id) AS doc_id",
            "crc32(ids) AS checksum",
            "monotonically_increasing_id() AS copy",
            "coalesce(ids, x'') AS ids",
        ),
        "token-ids",
    )
    counts = _count_ids(staged_df, id_bytes)
    header = _HEADER.pack(_MAGIC, block_tokens, len(counts))
    header += code_lengths(counts, max_code_length).tobytes()

    sort_keys = ("doc_id", "checksum", "copy")
    n_shards = max(1, math.ceil(counts.sum() / shard_tokens))
    shards = staged_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write = partial(_write_shard, output_uri, header, id_bytes)
    schema = "shard long, offset long, start long, n_tokens long"
    segments = stored(
        map_batches(shards.select("doc_id", "ids"), write, schema), "segments"
    )

    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = segments.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets = shard_sizes.select(
        "shard", coalesce(F.sum("size").over(preceding_shards), lit(0)).alias("base")
    )
    index_df = attach(segments, shard_offsets, "shard").withColumn(
        "start", expr("start + base")
    )
    index_df.drop("base").write.parquet(f"{output_uri}/segments")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read doc_id, ``start`` (global token offset), n_tokens and packed ``ids`` (4 bytes each)."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(_read_segment_index(spark, folder), _read_documents, schema)


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read token range ``[start, end)`` as (start, ids) rows, decoding only overlapping blocks."""
    overlaps_range = f"greatest(start, {start:d}) < least(start + n_tokens, {end:d})"
    read = partial(_read_range, start, end)
    return map_batches(
        _read_segment_index(spark, folder, overlaps_range),
        read,
        "start long, ids binary",
    )


@lru_cache(maxsize=1)
def _memo(definition: str, by_words: bool) -> WordTokenCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    split_table = np.zeros((256, 256), bool)
    if by_words:
        split_table[:, list(b" \n")] = split_table[ord("\n"), :] = True
        split_table[np.ix_(list(ascii_letters.encode()), list(b".,"))] = True

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordTokenCache(split_table, encode_words)


def _build_packing_tokenizer(
    definition: str, by_words: bool, end_id: int, id_bytes: int
) -> Callable[[pa.Array], Columns]:
    word_cache = _memo(definition, by_words)
    packed_type = pa.from_numpy_dtype(f"u{id_bytes}")

    def tokenize_and_pack(texts: pa.Array) -> Columns:
        id_lists = word_cache.encode(texts)
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.cast(packed_type).to_numpy(), offsets[1:], end_id
        )
        return {"ids": to_binary_array(ids, offsets + np.arange(len(offsets)))}

    return tokenize_and_pack


def _count_ids(df: DataFrame, id_bytes: int) -> np.ndarray:
    """Return the frequency of each token id. Collects at most one row per id to the driver."""

    def count_batches(batches: Batches) -> Batches:
        for batch in _split_into_segments(batches, id_bytes):
            counts = np.bincount(to_byte_buffer(batch["ids"])[0].view(f"<u{id_bytes}"))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    totals = (
        map_batches(df.select("ids"), count_batches, "id long, n long")
        .groupBy("id")
        .sum("n")
    )
    ids, sums = (column.to_numpy() for column in totals.toArrow().columns)
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = sums
    return counts


def _split_into_segments(batches: Batches, id_bytes: int) -> Batches:
    segment_bytes = _SEGMENT_TOKENS * id_bytes
    return (
        batch[part]
        for batch in batches
        for part in iter_slices(batch["ids"], segment_bytes)
    )


def _write_shard(
    folder: str, header: bytes, id_bytes: int, batches: Batches
) -> Batches:
    segments = _split_into_segments(batches, id_bytes)
    if (first_segment := next(segments, None)) is None:
        return
    code, block_tokens = _parse_header(header)
    shard = TaskContext.get().partitionId()
    start = 0
    index_rows = []
    with new_file(f"{folder}/shard-{shard:06d}.tokens") as file:
        file.write(header)
        for segment in chain([first_segment], segments):
            data, offsets = to_byte_buffer(segment["ids"])
            ids = data.view(f"<u{id_bytes}")
            documents = np.empty(len(segment), _DOCUMENT_DTYPE)
            documents["doc_id"] = segment["doc_id"].fill_null(0)
            documents["has_id"] = segment["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets) // id_bytes
            stream, checkpoints = code.encode(ids, block_tokens)
            index_rows.append(
                dict(shard=shard, offset=file.tell(), start=start, n_tokens=len(ids))
            )
            file.write(len(segment).to_bytes(8, "little") + documents.tobytes())
            file.write(checkpoints.astype("<i8").tobytes() + stream)
            start += len(ids)
    yield pa.RecordBatch.from_pylist(index_rows)


@lru_cache(maxsize=1)
def _parse_header(header: bytes) -> tuple[HuffmanCode, int]:
    _, block_tokens, _ = _HEADER.unpack_from(header)
    return (
        HuffmanCode(np.frombuffer(header, np.uint8, offset=_HEADER.size)),
        block_tokens,
    )


class _Segment:
    """Reader for one segment of an open shard file."""

    def __init__(self, file: pa.NativeFile, offset: int) -> None:
        fixed_header = file.read(_HEADER.size)
        magic, _, vocab_size = _HEADER.unpack(fixed_header)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        self._code, self._block = _parse_header(fixed_header + file.read(vocab_size))
        file.seek(offset)
        n_documents = int.from_bytes(file.read(8), "little")
        self.documents = np.frombuffer(
            file.read(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
        )
        n_blocks = math.ceil(self.documents["n_tokens"].sum() / self._block)
        self._checkpoints = np.frombuffer(file.read(8 * (n_blocks + 1)), "<i8")
        self._file = file
        self._stream_offset = file.tell()

    def read(self, start: int, end: int) -> np.ndarray:
        first_block, n_skip = divmod(start, self._block)
        bit_offsets = self._checkpoints[first_block : math.ceil(end / self._block) + 1]
        first_byte = int(bit_offsets[0]) // 8
        end_byte = (int(bit_offsets[-1]) + 7) // 8
        stream = self._file.read_at(
            end_byte - first_byte, self._stream_offset + first_byte
        )
        checkpoints = bit_offsets[:-1] - 8 * first_byte
        return self._code.decode(
            stream, checkpoints, self._block, n_skip + end - start
        )[n_skip:]


def _read_segment_index(
    spark: SparkSession, folder: str, condition: str = "true"
) -> DataFrame:
    """Read the segment index, repartitioned by segment count as each row references much data."""
    root = Folder(spark, folder).uri()
    segments = spark.read.parquet(f"{root}/segments").filter(condition)
    path = concat(lit(root), format_string("/shard-%06d.tokens", "shard"))
    n_partitions = max(1, math.ceil(segments.count() / 16))
    return segments.withColumn("path", path).repartition(n_partitions)


def _open_segments(batches: Batches) -> Iterator[tuple[_Segment, int, int]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with open_file(row["path"]) as file:
            yield _Segment(file, row["offset"]), row["start"], row["n_tokens"]


def _read_documents(batches: Batches) -> Batches:
    for segment, start, n_tokens in _open_segments(batches):
        documents = segment.documents
        offsets = sizes_to_offsets(documents["n_tokens"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(segment.read(0, n_tokens), offsets),
            }
        )


def _read_range(start: int, end: int, batches: Batches) -> Batches:
    for segment, segment_start, n_tokens in _open_segments(batches):
        local_start = max(start - segment_start, 0)
        ids = segment.read(local_start, min(end - segment_start, n_tokens))
        yield pa.record_batch(
            {"start": [segment_start + local_start], "ids": [ids.tobytes()]}
        )
