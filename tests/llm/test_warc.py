"""Tests for exact WARC round trips and for the index against an in-memory sort. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import timestamp_seconds

from tallyhouse.llm import queries, warc
from tallyhouse.llm.warc.index import merge_runs
from tallyhouse.llm.warc.records import Capture, build_capture_record, url_key
from tests.llm.corpus import generate_text, table
from tests.support.tables import bag, to_tuples

CONFLICTING_COLUMNS = "capture payload content original copies value line shard".split()
PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "at": pa.int64(),
}
PAGE_FIELDS |= dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", ""),
    (
        9003,
        "http://a.example/é \r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\n\x00\U0001f600\r\n\r\n",
    ),
    (None, "no id", "<p>shared"),
    (-4, "http://a.example/", "<p>shared"),
    *[(9005, "http://a.example/repeated", "<p>repeated")] * 2,
    (9004, "http://a.example/", "<p>repeated"),
]


def pages(spark, rows):
    return table(spark, PAGE_FIELDS, rows)


def compute_payload_digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def reference_captures(rows, revisit_from=0):
    max_id_by_payload = {}
    for page_id, _, html, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0])
    ):
        max_id_by_payload[html or ""] = page_id
    expected = Counter()
    for page_id, _, html, *_ in rows:
        payload_bytes = len((html or "").encode())
        response_id = max_id_by_payload[html or ""]
        is_revisit = page_id != response_id and payload_bytes >= revisit_from
        record_fields = ("revisit", response_id) if is_revisit else ("response", None)
        expected[
            (page_id, payload_bytes, compute_payload_digest(html), *record_fields)
        ] += 1
    return expected


def collect_captures(captures_df):
    return bag(
        captures_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Write a skewed crawl in which a third of the captures share a URL and a third share a payload."""
    rng = random.Random(1)
    rows = [
        (
            n,
            (
                "https://WWW.hot.example/"
                if n % 3 == 0
                else f"http://s{n % 7}.example/{n % 40}"
            ),
            (
                "<p>Not found"
                if rng.random() < 1 / 3
                else generate_text(rng.randrange(400), 30)
            ),
            1_600_000_000 + rng.randrange(10**6),
        )
        for n in range(900)
    ]
    archive_dir = tmp_path_factory.mktemp("crawl") / "archives"
    pages_df = pages(spark, rows + EDGE_CASE_ROWS).repartition(5)
    warc.write_archives(
        pages_df, str(archive_dir), timestamp_seconds("at"), archive_bytes=40_000
    )
    return rows, archive_dir


@pytest.fixture(scope="module")
def histories(spark, crawl):
    runs = warc.capture_runs(spark, str(crawl[1]), run_captures=37)
    return warc.capture_histories(runs, shard_captures=50)


def test_round_trip_preserves_pages(spark, crawl):
    rows, archive_dir = crawl
    restored = warc.read_pages(spark, str(archive_dir)).toArrow()
    assert bag(restored, "page_id", "html") == Counter(
        (r[0], r[2] or "") for r in rows + EDGE_CASE_ROWS
    )
    urls = dict(to_tuples(restored, "page_id", "url"))
    assert [urls[n] for n, *_ in rows] == [url for _, url, *_ in rows]
    assert urls[9001] == urls[9002] == "about:blank"
    assert urls[9003] == "http://a.example/%C3%A9%20%0D%0AWARC-Type:%20x"


def test_max_page_id_per_payload_is_the_response_record(crawl, histories):
    assert collect_captures(warc.resolve_revisits(histories)) == reference_captures(
        crawl[0] + EDGE_CASE_ROWS
    )


def test_histories_are_globally_sorted_when_hot_url_spans_shards(histories):
    captures = histories.orderBy("shard", "place").collect()
    keys = [(row.url_key, row.timestamp) for row in captures]
    assert keys == sorted(keys)
    for _, history in groupby(captures, lambda row: row.url_key):
        previous_digest = None
        for capture_no, row in enumerate(history, 1):
            assert (row.capture_no, row.changed) == (
                capture_no,
                row.payload_digest != previous_digest,
            )
            previous_digest = row.payload_digest
    hot_url_counts = Counter(
        row.shard for row in captures if row.url_key == "example,hot)/"
    )
    assert sum(hot_url_counts.values()) == 300
    assert max(hot_url_counts.values()) <= 100


def test_index_entries_point_to_standalone_gzip_members(crawl, histories):
    rows, archive_dir = crawl
    for entry in histories.filter("page_id BETWEEN 0 AND 899").collect():
        member = (archive_dir / entry.filename).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert (rows[entry.page_id][2].encode() in block) == (
            entry.record_type == "response"
        )
    for archive in archive_dir.glob("part-*"):
        assert archive.name.endswith(".warc.gz") and archive.stat().st_size < 41_000
        assert gzip.decompress(archive.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )


def test_small_payloads_are_not_deduplicated_and_large_payload_is_not_split(
    spark, tmp_path
):
    rows = [(1, "a", "abcd"), (2, "b", "abcd"), (3, "c", "abcde"), (4, "d", "abcde")]
    rows.append((5, "e", "long " * 4_000_000))
    warc.write_archives(
        pages(spark, rows).coalesce(1), f"{tmp_path}/out", revisit_from=5
    )
    captures_df = warc.capture_histories(warc.capture_runs(spark, f"{tmp_path}/out"))
    assert collect_captures(warc.resolve_revisits(captures_df)) == reference_captures(
        rows, revisit_from=5
    )


@pytest.mark.parametrize("damage", ["cut off", "other payload"])
def test_corrupt_archive_error_reports_filename_and_offset(spark, tmp_path, damage):
    record = build_capture_record(Capture(1, "http://a.example/", 0), b"<p>sound")
    # Both kinds of corruption are simulated.
    tampered_record = gzip.compress(gzip.decompress(record).replace(b"sound", b"wrong"))
    (tmp_path / "a.warc.gz").write_bytes(
        record + (record[:-9] if damage == "cut off" else tampered_record)
    )
    with pytest.raises(
        PySparkException, match=f"a.warc.gz is damaged at byte {len(record)}"
    ):
        warc.capture_runs(spark, str(tmp_path))


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=12))
def test_loser_tree_merge_matches_builtin_sort(runs):
    assert list(merge_runs(runs)) == sorted(line for run in runs for line in run)


@pytest.mark.parametrize(
    "url, key",
    [
        ("HTTPS://me@WWW.A.example:443/B/?z=1&a=2#top", "example,a)/b?a=2&z=1"),
        ("http://blog.a.example:8080", "example,a,blog:8080)/"),
        ("//[::1]/x y?", "[::1])/x%20y"),
        ("Not a URL", "not%20a%20url"),
        ("#top", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("size", [None, 0], ids=["sample", "empty"])
def test_query_matches_reference(spark, sample_dir, tmp_path, size):
    rows = (to_tuples(pq.read_table(f"{sample_dir}/pages.parquet")) + EDGE_CASE_ROWS)[
        :size
    ]
    pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_captures(
        queries.archived_captures(spark, str(tmp_path))
    ) == reference_captures(rows)
