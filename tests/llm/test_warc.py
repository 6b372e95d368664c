import base64
import hashlib
import random
import re
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from cloakroom.llm.seekable import SeekableReader
from cloakroom.llm.warc import Archive
from tests.llm.helpers import to_multiset, random_words

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAGE_ROWS = [
    *(
        (
            n,
            f"http://example.com/{n}",
            " ".join(random_words(random.Random(n % 150), 60)),
        )
        for n in range(200)
    ),
    (200, None, None),
    (201, "", ""),
    (202, "http://example.com/huge", "語" * 1_000_000),
    # Synthetic payload that mimics a WARC record boundary.
    *[
        (
            203,
            "http://example.com/twice",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        )
    ]
    * 2,
    (None, "http://example.com/no-id", ""),
    (-1, "http://example.com/again", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
]


@pytest.fixture
def archive(spark, frame, tmp_path) -> Archive:
    pages_df = frame(PAGE_SCHEMA, PAGE_ROWS).withColumns(
        {"payload": lit(1), "record_id": lit(1), "content": lit(1)}
    )
    return Archive(spark, str(tmp_path / "an archive")).write(
        pages_df, frame_bytes=4096, bundle_bytes=8192
    )


def test_all_pages_round_trip(archive):
    assert to_multiset(archive.pages()) == Counter(
        (id, url, html or "") for id, url, html in PAGE_ROWS
    )

    expected = Counter()
    for id, _, html in PAGE_ROWS:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, text in PAGE_ROWS
            if other_id is not None and (text or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if original_id == id else ("revisit", original_id)
        )
        expected[
            id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id",
    )
    assert to_multiset(archive.records(), *columns) == expected


def test_bundles_decompress_to_valid_warc_with_standard_zstd(archive, tmp_path):
    record_ids = Counter()
    bundles = list(tmp_path.rglob("*.warc.zst"))
    for path in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(path.read_bytes(), read_across_frames=True)
            .read()
        )
        assert remaining.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            if b"warcinfo" not in header:
                record_ids[
                    (
                        re.search(
                            r"Record-ID: <(urn:uuid:[0-9a-f-]{36})>", header.decode()
                        )[1],
                    )
                ] += 1
    assert len(bundles) > 4 and record_ids == to_multiset(archive.index(), "record_id")


def test_record_lookup_reads_only_its_frame(archive, tmp_path):
    target_df = (
        archive.index().filter("frame = 2").orderBy("page_id", "record_id").limit(1)
    )
    entry = target_df.first()
    path = next(tmp_path.rglob(entry.bundle))
    with path.open("rb") as stream:
        assert (
            entry.record_id.encode()
            in SeekableReader(stream).frame(2)[
                entry.offset : entry.offset + entry.length
            ]
        )

    # Deliberately corrupt the frame preceding the target frame.
    content = bytearray(path.read_bytes())
    content[content.index(zstandard.FRAME_HEADER, 1) + 40] ^= 0xFF
    path.write_bytes(content)
    assert to_multiset(archive.records(target_df), "record_id") == Counter(
        [(entry.record_id,)]
    )
    with pytest.raises(PythonException, match="Zstd"):
        archive.records().collect()


def test_ignores_orphan_files_from_failed_tasks(archive, tmp_path):
    bundle = next(tmp_path.rglob("*.warc.zst"))
    bundle.with_name("lost.warc.zst").write_bytes(bundle.read_bytes()[:-20])
    assert archive.records().count() == len(PAGE_ROWS)


def test_small_payloads_skip_deduplication_and_urls_are_escaped(
    spark, frame, tmp_path, as_on_a_cluster
):
    rows = [
        (1, "http://example.com/é x\r\nWARC-Type: y", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    ]
    records_df = (
        Archive(spark, str(tmp_path))
        .write(frame(PAGE_SCHEMA, rows), min_revisit_bytes=4)
        .records()
    )
    assert to_multiset(records_df, "page_id", "refers_to_page_id") == Counter(
        [(1, None), (2, None), (3, 4), (4, None)]
    )
    assert (
        records_df.filter("page_id = 1").first().url
        == "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20y"
    )
