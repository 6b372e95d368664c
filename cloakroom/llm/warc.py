"""WARC 1.1 archives in seekable Zstandard bundles, with an index for random access to records.

Records are grouped into independent frames, which compresses better than one frame per record and still
lets a reader seek to any of them. The index is a Parquet table that maps each record ID to its bundle, its
frame and its offset within the frame.

Tasks write uniquely named bundles through pyarrow's file systems. Spark commits the index, and only indexed
bundles belong to the archive: an orphaned bundle from a failed or speculative task is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cloakroom.errors import VerificationError
from cloakroom.llm.corpus import coalesce_empty
from cloakroom.llm.seekable import SeekableReader, SeekableWriter
from cloakroom.llm.tasks import ship_library
from cloakroom.operators.skew import get_shuffle_partitions, skew_join
from cloakroom.schema import column
from cloakroom.sources.filesystem import FileSystem, escape_glob
from cloakroom.sources.scratch import ScratchDir

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
    }
    | {"offset": pa.int64(), "length": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
    }
    | {
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
    | {"refers_to": pa.string(), "refers_to_page_id": pa.int64()}
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))
_DOUBLE_CRLF = b"\r\n\r\n"
_FRAME_RECORDS = 128


class Archive:
    """A WARC archive under ``folder``, with data files in ``bundles`` and the index table in ``index``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = FileSystem(spark, folder).absolute(folder)
        ship_library(spark)

    def write(
        self,
        pages: DataFrame,
        id: str = "page_id",
        url: str = "url",
        html: str = "html",
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = 2**18,
        bundle_bytes: int = 2**30,
        level: int = 3,
    ) -> Archive:
        """Write one record per row, with the UTF-8 encoded page as its payload. Archives are write-once.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response
        and the others become revisits of it, without a payload. Null ids sort lowest, and rows tied for the largest
        are all responses. A null page is stored as empty. URL characters outside printable ASCII are percent-encoded.
        A record larger than ``frame_bytes`` produces an oversized frame. Rows identical in all three columns get the
        same record ID.
        """
        df = pages.select(
            column(id).cast("bigint"), column(url), coalesce_empty(html).cast("binary")
        )
        df = df.toDF("page_id", "url", "payload").withColumn(
            "content", unhex(sha2("payload", 256))
        )
        df = df.withColumn("record_id", _record_id(struct("page_id", "url", "content")))
        grouped = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
        originals = grouped.agg(
            F.max(struct("page_id", "record_id")).alias("original"),
            count("*").alias("rows"),
        )
        originals = ScratchDir(self._spark, "revisits").keep_for_lookup(
            originals.where("rows > 1").drop("rows"), 160
        )
        original = when(
            ~col("original.page_id").eqNullSafe(col("page_id")), col("original")
        )
        records = (
            skew_join(df, originals, "content", "left")
            .withColumn("original", original)
            .drop("content")
        )

        folder = f"{self.folder}/bundles"
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, path = _file_system(folder)
            frames = _build_frames(_iter_rows(batches), date, frame_bytes)
            for first_frame in frames:
                name = f"{uuid.uuid4().hex}.warc.zst"
                with filesystem.open_output_stream(
                    f"{path}/{name}", compression=None
                ) as stream:
                    writer = SeekableWriter(stream, level)
                    writer.add_frame(_build_warcinfo_record(name, date))
                    for content, entries in chain([first_frame], frames):
                        location = {"bundle": name, "frame": writer.add_frame(content)}
                        yield pa.RecordBatch.from_pylist(
                            [entry | location for entry in entries], INDEX_SCHEMA
                        )
                        if writer.size >= bundle_bytes:
                            break
                    writer.finish()

        FileSystem(self._spark, folder).make_folder(folder)
        records.mapInArrow(
            write_bundles, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{self.folder}/index")
        return self

    def index(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            escape_glob(f"{self.folder}/index")
        )

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those whose ``record_id`` is in ``record_ids``, as `RECORD_SCHEMA` rows.

        Only the required frames are read, once each. A response's payload is verified against its digest.
        A revisit has a null payload, but the size and digest of the full payload.
        """
        entries = self.index()
        if record_ids is not None:
            entries = entries.join(
                record_ids.select("record_id").distinct(), "record_id", "left_semi"
            )
        folder = f"{self.folder}/bundles"

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = _file_system(folder)
            for bundle, bundle_rows in groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with filesystem.open_input_file(f"{path}/{bundle}") as stream:
                    reader = SeekableReader(stream)
                    for frame, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                        content = reader.frame(frame)
                        raw_records = [
                            content[row["offset"] : row["offset"] + row["length"]]
                            for row in frame_rows
                        ]
                        yield pa.RecordBatch.from_pylist(
                            list(map(_parse, raw_records)), RECORD_SCHEMA
                        )

        # Set the partition count explicitly, because an index entry is far smaller than the record it points to.
        ranges = entries.drop("record_id", "page_id").repartitionByRange(
            get_shuffle_partitions(entries), "bundle", "frame"
        )
        return ranges.sortWithinPartitions("bundle", "frame").mapInArrow(
            read_frames, from_arrow_schema(RECORD_SCHEMA)
        )

    def pages(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for `records`, resolving each revisit to its response's payload."""
        records = self.records(record_ids)
        revisits = records.where("record_type = 'revisit'").selectExpr(
            "page_id", "url", "refers_to AS record_id"
        )
        revisits = ScratchDir(self._spark, "revisits").keep(revisits)
        responses = (
            self.records(revisits)
            .select("record_id", "payload")
            .dropDuplicates(["record_id"])
        )
        resolved = skew_join(revisits, responses.hint("merge"), "record_id")
        page_columns = ("page_id", "url", col("payload").cast("string").alias("html"))
        return (
            records.where("record_type = 'response'")
            .select(*page_columns)
            .union(resolved.select(*page_columns))
        )


def _record_id(record_key: Column) -> Column:
    """Derive a deterministic UUIDv8 from a hash, so that a revisit can reference its response from any task."""
    digest = sha2(to_json(record_key), 256)
    return regexp_replace(
        digest, r"\A(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-a$4-$5"
    )


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _FRAME_RECORDS):
            yield from batch.slice(start, _FRAME_RECORDS).to_pylist()


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    """Yield the content of each frame with the index entries of its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = _build_page_record(page, date)
        ids = {"record_id": page["record_id"], "page_id": page["page_id"]}
        entries.append(ids | {"offset": len(content), "length": len(record)})
        content += record
        if len(content) >= frame_bytes or len(entries) == _FRAME_RECORDS:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Target-URI": (
            _PLACEHOLDER_URL
            if page["url"] is None
            else quote(page["url"], _URL_CHARACTERS)
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _build_record(
            "response", page["record_id"], date, fields, block + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original['record_id']}>",
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _build_record("revisit", page["record_id"], date, fields, block)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    block = b"software: cloakroom\r\nformat: WARC File Format 1.1\r\n"
    return _build_record("warcinfo", uuid.uuid4().urn, date, fields, block)


def _build_record(
    kind: str, record_id: str, date: str, fields: Mapping[str, object], block: bytes
) -> bytes:
    required = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", {**required, **fields}) + block + _DOUBLE_CRLF


def _build_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _payload_digest(payload)) != (size, digest):
        raise VerificationError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, original_id = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if is_response else None,
        "refers_to": None if is_response else fields["WARC-Refers-To"].strip("<>"),
        "refers_to_page_id": original_id and int(original_id),
    }


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
