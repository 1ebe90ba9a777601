"""All pages in this module are synthetic, and some archives are deliberately corrupted."""

import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from lossrun.llm import warc, warc_format
from tests.llm.support import (
    sort_nulls_last,
    generate_text,
    collect_sorted_tuples,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def record(record_id, **overrides):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:example:{record_id}>",
        "WARC-Date": "2026-01-01T00:00:00Z",
        "WARC-Target-URI": "https://example.org/",
    }
    header_overrides = {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    return warc_format.format_record(
        headers | header_overrides, generate_text(record_id, 200).encode()
    )


@pytest.fixture(scope="module")
def records():
    return [record(record_id) for record_id in range(100)]


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    edge_case_html = "é😀\x00\r\n\r\nWARC/1.1\r\n"
    rows = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n, 300)}</p>")
        for n in range(100)
    ]
    rows += [(100 + n, "https://example.org/same", edge_case_html) for n in range(50)]
    rows += [
        (200, None, None),
        (201, "a b\r\nc", ""),
        (None, "", ""),
        (202, "x:", generate_text(0, 300_000)),
    ]
    rows += [rows[0], rows[100]]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    warc.write_archives(
        pages_df, str(tmp_path / "crawl"), CAPTURED_AT, archive_bytes=100_000
    )
    records_df = warc.read_archives(spark, str(tmp_path / "crawl"))
    resolved_df = warc.resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "page_id", "original.page_id AS response", "coalesce(original.payload, payload)"
    )

    def get_original_page_id(page_id, html):
        max_page_id = max(
            i
            for i, _, other_html in rows
            if (other_html or "") == (html or "") and i is not None
        )
        return None if max_page_id == page_id else max_page_id

    expected = [
        (i, get_original_page_id(i, html), (html or "").encode()) for i, _, html in rows
    ]
    assert collect_sorted_tuples(resolved_df) == sort_nulls_last(expected)
    assert collect_sorted_tuples(
        records_df.filter("record_type = 'revisit'").select("payload").distinct()
    ) == [(b"",)]
    assert collect_sorted_tuples(records_df.filter("page_id IN (200, 201)"), "url") == [
        ("a%20b%0D%0Ac",),
        (warc.NO_URL,),
    ]
    magic_numbers = [
        file.read_bytes()[:4] for file in tmp_path.glob("crawl/*.warc.zst")
    ]
    assert len(magic_numbers) > 1 and b"\x5d\x2a\x4d\x18" in magic_numbers
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archives(pages_df, str(tmp_path / "crawl"), CAPTURED_AT)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "x:", "é" * (1 + n // 2)) for n in range(4)], SCHEMA
    )
    warc.write_archives(
        pages_df, str(tmp_path / "crawl"), CAPTURED_AT, min_revisit_bytes=4
    )
    record_types = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path / "crawl")), "page_id", "record_type"
    )
    assert record_types == [
        (0, "response"),
        (1, "response"),
        (2, "revisit"),
        (3, "response"),
    ]


def test_write_archives_handles_empty_input(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([], SCHEMA), str(tmp_path / "crawl"), CAPTURED_AT
    )
    assert warc.read_archives(spark, str(tmp_path / "crawl")).isEmpty()


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_loads_compressed_and_uncompressed_dictionaries(records, pack):
    dictionary = zstandard.train_dictionary(4096, records)
    dictionary_bytes = pack(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frames = [
        compressor.compress(raw_record) + b"\x53\x2a\x4d\x18\x02\0\0\0hi"
        for raw_record in records
    ]
    content = (
        struct.pack("<II", 0x184D2A5D, len(dictionary_bytes))
        + dictionary_bytes
        + b"".join(frames)
    )
    parsed_records = list(warc_format.read_archive(content))
    assert [parsed.payload.decode() for parsed in parsed_records] == [
        generate_text(n, 200) for n in range(100)
    ]
    assert all(
        content.startswith(frame, parsed.offset)
        for frame, parsed in zip(frames, parsed_records)
    )
    [without_dictionary] = warc_format.read_archive(b"".join(frames))
    assert "unreadable frame" in without_dictionary.error


@pytest.mark.parametrize(
    ("raw", "complaint"),
    [
        (record(1).replace(b"WARC/1.1", b"HTTP/1.1"), "version"),
        (record(1, WARC_Date=None), "warc-date is missing"),
        (record(1, WARC_Date="yesterday"), "warc-date is malformed"),
        (record(1, WARC_Type="revisit"), "warc-profile is missing"),
        (record(1, warc_type="resource"), "warc-type is repeated"),
        (record(1, Note="a\r\nno colon"), "malformed"),
        (
            record(1, WARC_Payload_Digest="sha256:00"),
            "warc-payload-digest does not match",
        ),
        (record(1)[:-5] + b"!\r\n\r\n", "warc-block-digest does not match"),
        (record(1)[:-2], "content-length"),
        (record(1) + record(2), "content-length"),
    ],
    ids=range(10),
)
def test_reports_invalid_record_and_continues_reading(raw, complaint):
    invalid_record, valid_record = warc_format.read_archive(
        warc_format.compress_archive([raw, record(3, Note="a\r\n b")])
    )
    assert complaint in invalid_record.error and invalid_record.payload is None
    assert valid_record.error is None and valid_record.headers["note"] == "a b"


def test_corruption_is_isolated_to_affected_frames(spark, tmp_path, records):
    content = bytearray(warc_format.compress_archive(records))
    offsets = [parsed.offset for parsed in warc_format.read_archive(bytes(content))]
    content[offsets[40] + 30] ^= 0xFF
    (tmp_path / "damaged.warc.zst").write_bytes(content[:-9])
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.offset for row in rows] == offsets
    assert [row.offset for row in rows if row.error] == [offsets[40], offsets[-1]]
    with pytest.raises(PythonException, match=f"offset {offsets[40]}"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_rejects_frame_exceeding_decompressed_size_limit():
    [rejected_record] = warc_format.read_archive(
        zstandard.compress(bytes(10**6)), max_record_bytes=1000
    )
    assert "more than 1000 bytes" in rejected_record.error
