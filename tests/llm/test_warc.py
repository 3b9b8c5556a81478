"""Web archives. The pages are made up, and some archives are damaged on purpose."""

import io

import pytest
import zstandard

from cuadre.llm import queries
from cuadre.llm.warc import page_records, read_warc, resolve_revisits, write_warc
from cuadre.llm.warc_format import encode_dictionary_frame, read_records
from tests.llm.support import generate_text
from tests.support import assert_matches_definition, sort_rows, collect_sorted

PAGE_SCHEMA = "page_id long, url string, html string"

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:made-up:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\nNote: folded\r\n line\r\n"
    b"WARC-Block-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_payloads_or_errors(archive, max_bytes=1 << 20):
    return [
        error or payload
        for *_, payload, error in read_records(io.BytesIO(archive), max_bytes)
    ]


def test_sample_pages_match_reference_and_archive_format(spark, sample_root, tmp_path):
    archive_dir = tmp_path / "archives"
    archived_df = queries.archived_pages(spark, sample_root, str(archive_dir))
    assert_matches_definition(archived_df, sample_root, "archived_pages")

    data = next(archive_dir.glob("*.warc.zst")).read_bytes()
    dictionary_end = 8 + int.from_bytes(data[4:8], "little")
    assert data[:4] == bytes.fromhex("5d2a4d18")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(data[8:dictionary_end])
    ).decompressobj()
    assert (
        decompressor.decompress(data[dictionary_end:]).count(b"WARC/1.1\r\n") == 1
        and decompressor.unused_data
    )
    with pytest.raises(FileExistsError):
        queries.archived_pages(spark, sample_root, str(archive_dir))


@pytest.mark.parametrize("stream_above", [0, 1 << 30])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, stream_above):
    large_html = "é" * 500
    small_html = "é" * 499 + "a"
    archive_dir = str(tmp_path / "odd pages 100%")
    expected = [
        (1, None, None, None),
        (2, "http://a.example/\r\nWARC-Type: revisit", "", None),
        (3, "http://a.example/ñ", "\r\n\r\nWARC/1.1\r\n\0", None),
        (4, "u", small_html, None),
        (5, "u", small_html, None),
        (6, "u", generate_text(1, 300_000), None),
        (None, "u", large_html, None),
        *[(page_id, "u", large_html, 900) for page_id in (-7, -7, *range(100, 400))],
        *[(900, "u", large_html, None)] * 2,
    ]
    pages_df = spark.createDataFrame([row[:3] for row in expected], PAGE_SCHEMA)
    write_warc(
        pages_df.selectExpr("*", "0 AS text", "0 AS sha1", "0 AS refers_to"),
        archive_dir,
    )
    records_df = page_records(read_warc(spark, archive_dir, stream_above=stream_above))
    assert records_df.filter(
        "record_type = 'revisit' AND length(payload) > 0"
    ).isEmpty()
    assert collect_sorted(
        resolve_revisits(records_df, "payload"), "page_id", "payload", "refers_to"
    ) == (
        sort_rows(
            (page_id, (html or "").encode(), refers_to)
            for page_id, _, html, refers_to in expected
        )
    )


def test_handles_empty_input(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert collect_sorted(read_warc(spark, str(tmp_path / "out"))) == []


def test_supports_compressed_dictionary_and_extension_frames():
    samples = [RECORD + generate_text(n).encode() for n in range(200)]
    dictionary = zstandard.train_dictionary(4096, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    )
    frame = compressor.compress(RECORD)
    dictionary_frame = encode_dictionary_frame(
        zstandard.compress(dictionary.as_bytes())
    )
    extension_frame = bytes.fromhex("502a4d18 02000000 abcd")
    assert read_payloads_or_errors(
        dictionary_frame + frame + extension_frame + frame
    ) == [b"hello", b"hello"]
    assert "Dictionary mismatch" in read_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "version"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 6"), "content-length"),
        (RECORD.replace(b"Length: 5", b"Length: x"), "content-length"),
        (RECORD.replace(b"Note:", b"Note"), "no name"),
        (RECORD.replace(b"hello", b"jello"), "warc-block-digest"),
        (RECORD[:-4], "content-length"),
        (RECORD * 2, "content-length"),
        (RECORD[:30], "never end"),
        (bytes(2 << 20), "larger than"),
    ],
    ids=range(10),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before, error, after = read_payloads_or_errors(
        b"".join(map(zstandard.compress, (RECORD, damaged, RECORD)))
    )
    assert before == after == b"hello" and complaint in error


def test_handles_archive_truncated_at_any_offset(spark, tmp_path):
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    for length in range(1, len(frame)):
        payload, error = read_payloads_or_errors(frame + frame[:length])
        assert payload == b"hello" and isinstance(error, str)
    assert "checksum" in read_payloads_or_errors(frame[:-4] + bytes(4))[0]

    (tmp_path / "cut.warc.zst").write_bytes(frame + frame[:20])
    (tmp_path / "empty.warc.zst").touch()
    records_df = read_warc(spark, str(tmp_path))
    assert collect_sorted(records_df, "offset", "headers.note", "error") == [
        (0, "folded line", None),
        (len(frame), None, "the archive ends inside a frame"),
    ]
    with pytest.raises(Exception, match="ends inside a frame"):
        page_records(records_df).collect()
