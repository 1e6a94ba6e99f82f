"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

A WARC file compressed as a single gzip stream is not splittable: one task must read it from the
start. ``normalise`` decompresses it once, rewrites each record byte for byte as a separate gzip
member, and writes a sidecar offset index. The result is still a valid ``.warc.gz`` and supports
random access from any number of tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    struct,
    to_json,
    unhex,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import warc_records
from tillbook.llm.storage import prepare_output_dir, new_file, open_file, stored
from tillbook.llm.workers import SLICE_BYTES, Batches, map_batches, iter_slices
from tillbook.support.files import data_files
from tillbook.support.joins import attach

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to_record string, "
    "payload binary, payload_digest string"
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"


def write_archives(
    pages_df: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write one record per row of ``pages_df`` (page_id, url, html), as one gzip stream per task.

    Payloads are deduplicated: the page with the smallest page_id is written as a response and its
    duplicates as revisits. Rows tied for the smallest id are all responses, and null ids sort
    last. Null html becomes an empty payload, a null url becomes ``about:blank``, and other columns
    are ignored. Returns the ``path`` and ``n_records`` of each file. Empty input writes no files.
    """
    output_dir = prepare_output_dir(pages_df.sparkSession, folder)
    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    uuid = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records_df = hashed_df.withColumn("record_id", uuid)
    with_references_df = attach(records_df, _find_revisits(records_df), "record_id")
    write_partition = partial(_write_archive, output_dir, captured_at)
    return stored(
        map_batches(with_references_df, write_partition, "path string, n_records long"),
        "archives",
    )


def normalise(
    spark: SparkSession, source: str, folder: str, level: int = 4
) -> DataFrame:
    """Rewrite each archive under ``source`` with one gzip member per record, and index it.

    Input may be single-member gzip, multi-member gzip or uncompressed. Each archive is processed
    by one task, which holds one compressed record in memory at a time. Returns ``source``,
    ``path``, ``n_records`` and ``damage`` per archive. If an archive is corrupt, the complete
    records before the error are kept and ``damage`` contains the error message.
    """
    normalise_partition = partial(
        _normalise_archives, prepare_output_dir(spark, folder), level
    )
    archives_df = data_files(spark, source).select("path")
    repartitioned_df = archives_df.repartition(max(1, archives_df.count()))
    schema = "source string, path string, n_records long, damage string"
    return stored(
        map_batches(repartitioned_df, normalise_partition, schema), "normalised"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``INDEX_SCHEMA`` rows of a folder's normalised archives, adding the archive path."""
    index_df = (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder)
    )
    index_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return index_df.withColumn(
        "path", left(index_path, F.length(index_path) - len(INDEX_SUFFIX))
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records referenced by ``read_index`` rows, using ``RECORD_SCHEMA``.

    Filter the index to read a subset. ``payload_digest`` is the base32 SHA-1 of the payload
    actually read, which is empty for a revisit.
    """
    fetch_partition = partial(
        _fetch_records, to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    )
    return map_batches(
        index_df.select("path", "offset", "length"), fetch_partition, RECORD_SCHEMA
    )


def describe_captures(records_df: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its full payload.

    A revisit takes these from the response it references, whose page id is ``refers_to``. All
    three are null if that response is missing from ``records_df``.
    """
    payload_metadata = struct(
        col("page_id").alias("owner"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
    )
    captures_df = stored(
        records_df.where(col("record_type").isin("response", "revisit")).select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to_record",
            payload_metadata.alias("own"),
        ),
        "captures",
    )
    is_response = col("record_type") == "response"
    responses_df = captures_df.where(is_response).selectExpr(
        "record_id AS refers_to_record", "own AS original"
    )
    resolved_metadata = when(is_response, col("own")).otherwise(col("original"))
    return attach(captures_df, responses_df.distinct(), "refers_to_record").select(
        "page_id",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "record_type",
        col("original.owner").alias("refers_to"),
    )


def _find_revisits(records_df: DataFrame) -> DataFrame:
    """Map each revisit to its original record, comparing digests rather than payloads."""
    digests_df = stored(records_df.select("page_id", "digest", "record_id"), "digests")
    sort_key = struct(col("page_id").isNull(), "page_id", "record_id")
    originals_df = digests_df.groupBy("digest").agg(F.min(sort_key).alias("first"))
    duplicates_df = attach(digests_df, originals_df, "digest").where(
        "NOT page_id <=> first.page_id"
    )
    references_df = duplicates_df.selectExpr(
        "record_id", "first.record_id AS refers_to_record"
    )
    return stored(references_df.distinct(), "revisits")


def _write_archive(folder: str, captured_at: str, batches: Batches) -> Batches:
    pages = (
        page
        for batch in batches
        for row_slice in iter_slices(batch["payload"], SLICE_BYTES)
        for page in batch[row_slice].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    n_records = 0
    with new_file(path) as archive:
        for page in chain([first_page], pages):
            archive.write(compressor.compress(_build_page_record(page, captured_at)))
            n_records += 1
        archive.write(compressor.flush())
    yield pa.record_batch({"path": [path], "n_records": [n_records]})


def _build_page_record(page: dict[str, Any], captured_at: str) -> bytes:
    is_revisit = page["refers_to_record"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": captured_at,
        "WARC-Target-URI": warc_records.encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_records.encode_base32(page['digest'])}",
        "WARC-Profile": warc_records.REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to_record"],
        "Page-ID": page["page_id"],
    }
    return warc_records.build_http_record(
        fields, page["payload"], omit_payload=is_revisit
    )


def _normalise_archives(folder: str, level: int, batches: Batches) -> Batches:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        # Append a path hash, since archives in different subfolders may share a file name.
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        file_name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:16]}.warc.gz"
        path, offset, n_records, error_message = f"{folder}/{file_name}", 0, 0, None
        # Close the index after the archive so it never references a missing file.
        with (
            open_file(source) as source_file,
            new_file(path + INDEX_SUFFIX) as index_file,
            new_file(path) as archive,
        ):
            try:
                for member, fields in _iter_gzip_members(source_file, level):
                    archive.write(member)
                    index_file.write(
                        _encode_index_line(file_name, offset, len(member), fields)
                    )
                    offset, n_records = offset + len(member), n_records + 1
            except (
                warc_records.CorruptArchiveError,
                gzip.BadGzipFile,
                zlib.error,
                EOFError,
            ) as error:
                error_message = str(error)
        summary = {"source": [source], "path": [path], "n_records": [n_records]}
        yield pa.record_batch(
            summary | {"damage": pa.array([error_message], pa.string())}
        )


def _iter_gzip_members(
    source_file: pa.NativeFile, level: int
) -> Iterator[tuple[bytes, dict[str, str]]]:
    """Yield each record of an archive as a gzip member, along with its header fields."""
    stream: BinaryIO = io.BufferedReader(source_file, 1 << 20)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    while parsed_header := warc_records.read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        chunks = map(
            compressor.compress,
            chain([header], warc_records.iter_block_chunks(stream, fields)),
        )
        yield b"".join(chunks) + compressor.flush(), fields


def _encode_index_line(
    file_name: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {
        "file": file_name,
        "offset": offset,
        "length": length,
    } | _extract_record_metadata(fields)
    return json.dumps(entry).encode() + b"\n"


def _extract_record_metadata(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _fetch_records(schema: pa.Schema, batches: Batches) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for path, archive_entries in groupby(entries, itemgetter("path")):
        with open_file(path) as archive:
            reader = io.BufferedReader(archive, 1 << 18)
            for entry in archive_entries:
                reader.seek(entry["offset"])
                record = zlib.decompress(reader.read(entry["length"]), _GZIP_WBITS)
                records.append(_parse_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)


def _parse_record(record: bytes) -> dict[str, Any]:
    stream = io.BytesIO(record)
    _, fields = warc_records.read_header(stream)
    payload = warc_records.read_payload(stream, fields)
    return _extract_record_metadata(fields) | {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": warc_records.payload_digest(payload),
    }
