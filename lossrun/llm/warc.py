"""Read and write web archives (``.warc.zst``) with payload deduplication.

All file I/O goes through Spark, so any storage that Spark supports can be used, and output from
failed or duplicate task attempts is never visible.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm import warc_format
from lossrun.scale.bloom import BloomFilter
from lossrun.scale.joins import salted_lookup_join
from lossrun.scale.ordering import first_per_key
from lossrun.scale.sampling import sample_for_partitioning
from lossrun.sources.filesystem import SharedPath
from lossrun.sources.scratch import materialize

SUFFIX = ".warc.zst"
# Target uncompressed sizes for one archive and for one batch of records returned to Spark.
ARCHIVE_BYTES = 64 * 2**20
BATCH_BYTES = 8 * 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_RECORD_SCHEMA = "archive string, offset long, headers map<string,string>, payload binary, error string"
_RECORD_TYPES = (
    pa.int64(),
    pa.map_(pa.string(), pa.string()),
    pa.binary(),
    pa.string(),
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a ``response`` and the rest as ``revisit`` records. Rows tied for that id,
    including duplicate rows, are all responses; null ids sort lowest. Null html becomes an empty
    payload, and a null or empty url becomes ``about:blank``. Other columns are ignored, and empty
    input writes no records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(
            F.nullif(F.col("url").cast("string"), F.lit("")), F.lit(NO_URL)
        ).alias("url"),
        payload.alias("payload"),
        # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    capture_key = F.struct("page_id", "url")
    captures = materialize(
        df.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        captures.groupBy("content")
        .agg(F.max(capture_key).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    # Use a Bloom filter so that only possible duplicates are shuffled for the join.
    bloom = BloomFilter(originals.select("content"))
    sample = sample_for_partitioning(captures, capture_key)
    candidates = salted_lookup_join(
        bloom.possible(df), {"content": originals}, capture_key, sample
    )
    all_pages = candidates.unionByName(bloom.impossible(df), allowMissingColumns=True)
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _build_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for chunk in _batch_by_size(
            ((record, len(record)) for record in records), archive_bytes
        ):
            yield pa.record_batch({"archive": [warc_format.compress_archive(chunk)]})

    archives = all_pages.withColumn("original", original).mapInArrow(
        compress, "archive binary"
    )
    # The text writer preserves raw bytes. Use a skippable frame as lineSep so readers ignore it.
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir,
        compression="none",
        lineSep=warc_format.build_skippable_frame().decode(),
    )
    SharedPath(pages.sparkSession, output_dir).change_suffixes(".txt", SUFFIX)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path``, one row per record. Each file must be under 2 GB.

    Returns ``archive``, ``offset``, ``headers`` (with lowercase names), ``payload`` (without HTTP
    headers), ``error`` and the main headers as separate columns. Validates the version, required
    headers, lengths and digests. An invalid record or corrupt frame fails a ``strict`` read;
    otherwise it produces a row with ``error`` set, and reading continues.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            records = warc_format.read_archive(content.as_py())
            for chunk in _batch_by_size(
                ((r, len(r.payload or b"") + 1024) for r in records), BATCH_BYTES
            ):
                if strict and (
                    invalid := next((record for record in chunk if record.error), None)
                ):
                    raise ValueError(
                        f"{name}, offset {invalid.offset}: {invalid.error}"
                    )
                columns = [
                    pa.repeat(name, len(chunk)),
                    *map(pa.array, zip(*chunk), _RECORD_TYPES),
                ]
                yield pa.record_batch(columns, ["archive", *warc_format.Record._fields])

    reader = spark.read.format("binaryFile").schema(_FILE_SCHEMA)
    files = reader.load(path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True)
    headers = F.col("headers")
    return (
        files.select("path", "content")
        .mapInArrow(decode, _RECORD_SCHEMA)
        .withColumns(
            {
                "record_id": headers["warc-record-id"],
                "record_type": headers["warc-type"],
                "url": headers["warc-target-uri"],
                "refers_to": headers["warc-refers-to"],
                "page_id": headers["page-id"].try_cast("long"),
            }
        )
    )


def resolve_revisits(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    It is null for other record types, and when the response is missing from ``records``.
    """
    responses = records.filter("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = {"refers_to": first_per_key(responses, ["refers_to"], ["original"])}
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    df = records.drop("original")
    revisits = salted_lookup_join(
        df.filter(is_revisit), originals, spread_by="record_id"
    )
    return df.filter(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": warc_format.format_digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["content"], date),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEAD % len(payload) + (b"" if original else payload)
    return warc_format.format_record(headers, block)


def _record_id(page: dict, content_hash: bytes, date: str) -> str:
    """Build a deterministic id, so a revisit can reference its response without reading it."""
    name = f"{page['url']} {page['page_id']} {date} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces, line breaks and other characters not allowed in a URI header."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]")


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        total_size += size
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
