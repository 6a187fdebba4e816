"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, so it can be read given only its offset and length. Writing the index also
commits the archive: each task attempt writes uniquely named files, and the index lists only the files from attempts
that Spark committed.
"""

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelake.folders import Folder
from tapelake.llm.frames import settle
from tapelake.session import shuffle_partitions

INDEX_SCHEMA = "file string, offset long, length long, url string, payload_digest string, page_id long, record_type string"
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END_OF_HEADERS = b"\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class Archive:
    """A directory with WARC files under ``records`` and a Parquet index under ``index``. The file system must be
    accessible to both Spark and PyArrow.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        *,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        max_file_bytes: int = 2**30,
    ) -> "Archive":
        """Write one record per row, with its full UTF-8 ``html`` as the payload. Fails if the index already exists.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ``page_id`` is written
        as a response, and duplicates with a different or null id become revisit records with no payload. Duplicate
        rows produce duplicate records. Null ``html`` is treated as empty, and a null id or URL is omitted from the
        record. Invalid URI characters are percent-encoded in the record, but not in the index. Other columns are
        ignored, and empty input produces an empty archive.
        """
        archive = cls(pages.sparkSession, path)
        payload = coalesce("html", lit("")).cast("binary")
        rows = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            sha2(payload, 256).alias("payload_digest"),
        )
        first_page = F.min(
            when(col("page_id").isNotNull(), struct("page_id", "url"))
        ).alias("original")
        by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy(
            "payload_digest"
        )
        originals = settle(
            by_digest.agg(first_page, count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        records_uri = archive._records_uri()
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = _write_files(_rows(batches), records_uri, date, max_file_bytes)
            while chunk := list(islice(entries, 10_000)):
                yield pa.RecordBatch.from_pylist(chunk, schema)

        rows.join(originals, "payload_digest", "left").mapInArrow(
            write_files, INDEX_SCHEMA
        ).write.parquet(f"{path}/index")
        return archive

    def index(self) -> DataFrame:
        """Read the index, which has one ``INDEX_SCHEMA`` row per record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, where: Column | str = "true") -> DataFrame:
        """Read the records whose index rows match ``where``, fetching only the required byte ranges.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page), ``payload_digest`` and
        ``payload``. Revisits get the payload of the original response. Fails if a payload doesn't match its digest.
        """
        location_cols = ["file", "offset", "length"]
        selected = self.index().where(where)
        is_response = col("record_type") == "response"
        responses = self._fetch(selected.where(is_response).select(location_cols))
        revisits = settle(
            self._fetch(selected.where(~is_response).select(location_cols)).drop(
                "payload"
            )
        )
        originals = (
            self.index()
            .where(is_response)
            .join(revisits.select("payload_digest").distinct(), "payload_digest")
        )
        originals = settle(
            originals.groupBy("payload_digest").agg(
                F.min(struct(*location_cols)).alias("place")
            )
        )
        resolved_revisits = revisits.join(originals, "payload_digest").select(
            "place.*", *revisits.columns
        )
        return responses.unionByName(self._fetch(resolved_revisits))

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Fetch the record at each ``file``, ``offset`` and ``length``. Other input columns override its fields."""
        records_uri = self._records_uri()
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(records_uri)
            for name, file_locations in groupby(
                _rows(batches), lambda location: location["file"]
            ):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    for group in coalesce_ranges(file_locations):
                        yield pa.RecordBatch.from_pylist(
                            _read_coalesced_range(file, group), schema
                        )

        # Partition revisits by their own page to avoid skew, since any number of them can refer to one record.
        bucket = (
            xxhash64("page_id", "url")
            if "page_id" in locations.columns
            else expr(f"offset div {_BYTES_PER_TASK}")
        )
        repartitioned = locations.repartition(
            shuffle_partitions(self.spark), "file", bucket
        )
        return repartitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_files, _RECORD_SCHEMA
        )

    def _records_uri(self) -> str:
        return (Folder(self.spark, self.path) / "records").uri()


def coalesce_ranges(
    locations: Iterable[dict], max_gap: int = 2**16, max_bytes: int = 2**21
) -> Iterator[list[dict]]:
    """Coalesce byte ranges, already sorted by ``offset``, into groups that can each be fetched in one read.

    A group spans gaps of up to ``max_gap`` bytes and ends once its size, including gaps, reaches ``max_bytes``.
    """
    group, end, size = [], 0, 0
    for location in locations:
        if group and (location["offset"] - end > max_gap or size >= max_bytes):
            yield group
            group, size = [], 0
        size += location["length"] + (max(location["offset"] - end, 0) if group else 0)
        end = location["offset"] + location["length"]
        group.append(location)
    if group:
        yield group


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_files(
    pages: Iterator[dict], records_uri: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write pages to new WARC files, rolling over at ``max_file_bytes``, and yield their index entries."""
    filesystem, root = fs.FileSystem.from_uri(records_uri)
    for first_page in pages:
        filesystem.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=2**20
        ) as file:
            fields = {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
            offset = file.write(
                _serialize_record(
                    "warcinfo",
                    _record_id(name),
                    date,
                    fields,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                record_type, member = _serialize_page(page, date)
                entry = {key: page[key] for key in ("url", "payload_digest", "page_id")}
                yield entry | {
                    "file": name,
                    "offset": offset,
                    "length": len(member),
                    "record_type": record_type,
                }
                offset += file.write(member)
                if offset >= max_file_bytes:
                    break


def _serialize_page(page: dict, date: str) -> tuple[str, bytes]:
    original = page["original"]
    digest = page["payload_digest"]
    payload = page["payload"]
    fields = {
        "WARC-Target-URI": _as_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    record_id = _record_id(page["page_id"], page["url"], digest)
    if original is None or original["page_id"] == page["page_id"]:
        return "response", _serialize_record(
            "response", record_id, date, fields, http_headers + payload
        )
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return "revisit", _serialize_record(
        "revisit", record_id, date, fields, http_headers
    )


def _as_uri(url: str | None) -> str | None:
    return url and quote(url, safe=_URI_PUNCTUATION)


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _serialize_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return gzip.compress(
        b"".join([header, _END_OF_HEADERS, block, _END_OF_HEADERS]),
        compresslevel=3,
        mtime=0,
    )


def _read_coalesced_range(file: pa.NativeFile, locations: Sequence[dict]) -> list[dict]:
    start = locations[0]["offset"]
    data = memoryview(
        file.read_at(locations[-1]["offset"] + locations[-1]["length"] - start, start)
    )
    return [
        _parse_record(data[location["offset"] - start :][: location["length"]])
        | location
        for location in locations
    ]


def _parse_record(member: memoryview) -> dict:
    header, _, body = zlib.decompress(member, wbits=zlib.MAX_WBITS + 16).partition(
        _END_OF_HEADERS
    )
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = body[: int(fields["Content-Length"])].partition(_END_OF_HEADERS)[2]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if (
        fields["WARC-Type"] == "response"
        and hashlib.sha256(payload).hexdigest() != digest
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": payload,
    }
