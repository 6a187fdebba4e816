import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tapelake.llm.plans import warc_round_trip
from tapelake.llm.warc import Archive, coalesce_ranges
from tests.builders import make_df, values
from tests.llm.corpora import add_conflicting_columns

SHARED, SHORT = "é" * 50, "é" * 49 + "!"

# Synthetic pages; one payload mimics a record boundary, and one URL attempts header injection.
PAGES = [
    (7, "http://a.example/7", SHARED),
    (3, "http://a.example/3", SHARED),
    (3, "http://a.example/3", SHARED),
    (None, None, SHARED),
    (4, "http://a.example/4\r\nWARC-Type: revisit", SHORT),
    (5, "", SHORT),
    (6, "http://a.example/6", None),
    (
        8,
        "http://a.example/8",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 100_000,
    ),
]


def pages(*rows):
    return add_conflicting_columns(
        make_df("page_id long, url string, html string", rows)
    ).coalesce(2)


@pytest.fixture
def archive(tmp_path):
    return Archive.write(
        pages(*PAGES), str(tmp_path / "an archive"), max_file_bytes=1200
    )


def test_all_payloads_round_trip(archive):
    records = values(archive.read(), "page_id", "record_type", "refers_to", "payload")
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert len(records) == len(PAGES)
    assert all(payload == payloads[page_id] for page_id, _, _, payload in records)
    assert [record[:3] for record in records if record[1:3] != ("response", None)] == [
        (None, "revisit", 3),
        (7, "revisit", 3),
    ]


def test_index_points_to_valid_warc_records(archive):
    for entry in archive.index().collect():
        gzip_member = Path(archive.path, "records", entry.file).read_bytes()[
            entry.offset :
        ][: entry.length]
        header, _, block = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        payload = block[:-4].partition(b"\r\n\r\n")[2]
        if entry.record_type == "revisit":
            assert not payload
        else:
            assert hashlib.sha256(payload).hexdigest() == entry.payload_digest


def test_filtered_read_decodes_only_required_records(archive):
    for entry in archive.index().filter("page_id NOT IN (3, 7)").collect():
        with Path(archive.path, "records", entry.file).open("r+b") as file:
            # Corrupt the record so that any read that decodes it fails.
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    assert values(archive.read("url LIKE '%/7'"), "url", "payload") == [
        ("http://a.example/7", SHARED.encode())
    ]


def test_write_fails_if_archive_exists(archive):
    with pytest.raises(AnalysisException, match="already exists"):
        Archive.write(pages(), archive.path)


def test_coalesces_nearby_ranges_up_to_max_bytes():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]


def test_round_trip_report_matches_brute_force(spark, tmp_path):
    rng, expected = random.Random(0), []
    payloads = {
        page_id: "é" * rng.randint(0, 120)
        for page_id in rng.sample(range(-500, 500), 400)
    }
    for page_id, html in sorted(payloads.items()):
        data = html.encode()
        first_id = min(
            other_id for other_id, other_html in payloads.items() if other_html == html
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(data) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(data), hashlib.sha256(data).hexdigest(), *type_and_ref)
        )
    rows = (
        (page_id, f"http://a.example/{page_id}", html or None)
        for page_id, html in payloads.items()
    )
    pages(*rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert values(warc_round_trip(spark, str(tmp_path))) == expected
