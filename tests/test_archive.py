"""Tests for reading hourly archive files. All lines and corrupt files are synthetic."""

import gzip
import io
import random
import zlib
from urllib.error import HTTPError

import pytest

from starwake.clock import Period, utc
from starwake.operators.lines import count_star_lines, star_lines
from starwake.plans.archive_tables import (
    audit_lines,
    build_event_table,
    event_table,
    inspect_hours,
    quarantine_table,
)
from starwake.sources import archive as archive_module
from starwake.sources.archive import (
    FolderArchive,
    RecordedArchive,
    RemoteArchive,
    open_archive,
)
from starwake.sources.gzip_check import inspect_gzip_stream
from tests.samples import gzip_lines, make_star_line
from tests.support import collect_rows, table

HOURS = Period.between("2024-01-01T05:00", "2024-01-01T12:00").hours()

MIXED_LINES = [
    make_star_line("a/b"),
    make_star_line("a/b"),
    '{"type":"WatchEvent","repo":{"name":"a/b"},"created_at":"2023-06-01T00:00:00Z"}',
    r'{"type":"Watch\u0045vent","repo":{"name":"a\/b"}}',
    make_star_line("a/b", "PushEvent"),
    '{"type":"WatchEvent"}',
    make_star_line(""),
    "not json",
    "",
    '{"type":"WatchEvent","repo":{"name":"cut/x"},"p":',
    make_star_line("tail/x") + " junk",
    f"[{make_star_line('array/x')}]",
    '{"type":"WatchEvent","repo":null}',
    "a line\u2028with\x85other breaks ",
]


@pytest.fixture
def folder(tmp_path):
    """Create an archive directory for hours 5 to 11, plus two files with invalid names.

    In order, the hours are: mixed lines, truncated, not gzip, missing, no star events,
    bad checksum and empty.
    """
    rng = random.Random(1)
    large_gzip = gzip_lines(
        [make_star_line(f"lost/{rng.random()}") for _ in range(20_000)]
    )
    files = {
        "2024-01-01-5.json.gz": gzip_lines(MIXED_LINES[:2])
        + gzip_lines(MIXED_LINES[2:]),
        "2024-01-01-6.json.gz": large_gzip[: len(large_gzip) // 2],
        "2024-01-01-7.json.gz": make_star_line("plain/x").encode(),
        "2024-01-01-9.json.gz": gzip_lines([make_star_line("a/b", "PushEvent")]),
        "2024-01-01-10.json.gz": large_gzip[:-8] + bytes(4) + large_gzip[-4:],
        "2024-01-01-11.json.gz": gzip_lines([]),
        "2024-01-01-08.json.gz": gzip_lines([make_star_line("padded/x")]),
        "latest.json.gz": gzip_lines([make_star_line("stray/x")]),
    }
    archive_dir = tmp_path / "the archive, 100%"
    archive_dir.mkdir()
    for name, content in files.items():
        (archive_dir / name).write_bytes(content)
    return archive_dir


def get_error_types_by_hour(fetch_result):
    return {
        hour.hour: error.partition(":")[0]
        for hour, error in fetch_result.problems.items()
    }


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_validates_gzip_stream_regardless_of_chunk_size(chunk_size):
    def split_into_chunks(data):
        return [
            data[start : start + chunk_size]
            for start in range(0, len(data), chunk_size)
        ]

    content = gzip.compress(b"x" * 20_000_000) + gzip.compress(b"abc")
    assert inspect_gzip_stream(split_into_chunks(content)) == (20_000_003, False)
    for corrupt_content in (b"", content[:-1], content + b"junk", content[1:]):
        with pytest.raises(zlib.error):
            inspect_gzip_stream(split_into_chunks(corrupt_content))


def test_folder_archive_reads_only_intact_files(spark, folder):
    fetch_result = FolderArchive(spark, str(folder)).fetch(HOURS)
    assert get_error_types_by_hour(fetch_result) == {
        6: "damaged",
        7: "damaged",
        8: "absent",
        10: "damaged",
    }
    assert [
        line for hour, line in collect_rows(fetch_result.lines) if hour.hour == 5
    ] == MIXED_LINES
    assert collect_rows(count_star_lines(fetch_result.lines)) == [(HOURS[0], "a/b", 4)]


def test_preserves_byte_order_mark_in_first_line(spark, tmp_path):
    lines_by_hour = {
        5: ["\ufeffa", "b", "\ufeffc"],
        6: ["plain"],
        7: ["\ufeff\ufeff", ""],
    }
    for hour, lines in lines_by_hour.items():
        (tmp_path / f"2024-01-01-{hour}.json.gz").write_bytes(gzip_lines(lines))
    rows = collect_rows(FolderArchive(spark, str(tmp_path)).fetch(HOURS).lines)
    assert {
        n: [line for hour, line in rows if hour.hour == n] for n in lines_by_hour
    } == lines_by_hour


def test_counts_other_event_types(spark, folder):
    lines = FolderArchive(spark, str(folder)).fetch(HOURS).lines
    counts = sorted(collect_rows(count_star_lines(lines, "PushEvent")))
    assert counts == [(HOURS[0], "a/b", 1), (HOURS[4], "a/b", 1)]


def test_hour_listing_ignores_invalid_filenames(spark, folder):
    assert [hour.hour for hour in FolderArchive(spark, str(folder)).hours()] == [
        5,
        6,
        7,
        9,
        10,
        11,
    ]


def test_repartitions_large_file_before_parsing(spark, folder, monkeypatch, capsys):
    monkeypatch.setattr(archive_module, "TEXT_PER_TASK", (100, 200))
    lines = FolderArchive(spark, str(folder)).fetch(HOURS[:1]).lines
    assert lines.selectExpr("spark_partition_id()").distinct().count() > 1
    assert sorted(line for _, line in collect_rows(lines)) == sorted(MIXED_LINES)

    star_lines(lines).explain()
    post_shuffle, _, pre_shuffle = capsys.readouterr().out.partition(
        "RoundRobinPartitioning"
    )
    assert (
        "from_json" in post_shuffle
        and "from_json" not in pre_shuffle
        and "Contains" in pre_shuffle
    )


def test_remote_archive_validates_downloads(spark, folder):
    fetch_result = RemoteArchive(spark, folder.as_uri() + "/").fetch(HOURS)
    assert sorted(get_error_types_by_hour(fetch_result)) == [6, 7, 8, 10]
    assert collect_rows(count_star_lines(fetch_result.lines)) == [(HOURS[0], "a/b", 4)]


def test_fetch_reports_download_errors_without_raising(spark):
    content = gzip_lines([make_star_line("a/b")])

    def open_url(url):
        if url == "https://archive.example/2024-01-01-5.json.gz":
            return io.BytesIO(content)
        if url.endswith("-6.json.gz"):
            raise TimeoutError("no answer")
        raise HTTPError(
            url, 404 if url.endswith("-7.json.gz") else 503, "refused", None, None
        )

    fetch_result = RemoteArchive(
        spark, "https://archive.example", open_url=open_url
    ).fetch(HOURS[:4])
    assert get_error_types_by_hour(fetch_result) == {
        6: "failed",
        7: "absent",
        8: "failed",
    }
    assert collect_rows(fetch_result.lines) == [(HOURS[0], make_star_line("a/b"))]


def test_open_archive_selects_implementation_by_uri_scheme(spark, tmp_path):
    assert isinstance(open_archive(spark, "https://archive.example"), RemoteArchive)
    assert isinstance(open_archive(spark, tmp_path.as_uri()), FolderArchive)


def test_recorded_archive_reads_only_intact_published_files(spark):
    filenames = [f"2024-01-01-{hour.hour}.json.gz" for hour in HOURS]
    lines = table(
        spark, "archive_lines", [(n, name, "x") for n, name in enumerate(filenames)]
    )
    states = [
        ("2024-01-02T00:00", 200, "ok"),
        ("2024-01-02T00:00:01", 200, "ok"),
        (None, 200, "ok"),
        ("2024-01-01", None, "ok"),
        ("2024-01-01", 200, None),
        ("2024-01-01", 404, None),
    ]
    files = table(
        spark,
        "archive_files",
        [(name, *state) for name, state in zip(filenames, states)],
    )
    fetch_result = RecordedArchive(lines, files, as_of="2024-01-02").fetch(HOURS)
    assert collect_rows(fetch_result.lines) == [(HOURS[0], "x")]
    assert sorted(fetch_result.problems) == HOURS[1:]


def test_inspect_hours_counts_lines_in_intact_files(spark, folder):
    report = inspect_hours(
        spark, FolderArchive(spark, str(folder)), [HOURS[0], HOURS[1], HOURS[6]]
    )
    assert collect_rows(
        report.orderBy("hour").select("is_intact", "lines", "bad_lines")
    ) == [
        (True, 14, 6),
        (False, 0, 0),
        (True, 0, 0),
    ]


def test_audit_quarantines_invalid_lines(spark, tmp_path):
    rows = [(line_id, "stray", line) for line_id, line in enumerate(MIXED_LINES)]
    lines = table(spark, "archive_lines", rows)
    files = table(spark, "archive_files", [("2024-01-01-5.json.gz", None, 200, "ok")])
    assert sorted(collect_rows(audit_lines(lines, files, str(tmp_path)))) == [
        ("2024-01-01-5.json.gz", HOURS[0], True, 0, 0, 0, 0, 0),
        ("stray", None, False, 14, 6, 1, 3, 4),
    ]
    assert sorted(collect_rows(quarantine_table(spark, str(tmp_path)).read())) == [
        ("stray", n, "nameless_star" if n in (5, 6, 12) else "bad_line", MIXED_LINES[n])
        for n in range(5, 14)
    ]


def test_reads_typed_events_by_day_partition(spark, tmp_path):
    fork_line = (
        '{"type":"ForkEvent","actor":{"login":""},"repo":{"name":"/x/y"},'
        '"created_at":"2020-01-01T02:00:00+02:00"}'
    )
    rows = [
        (1, "2024-01-01T23:00", fork_line),
        (2, "2024-01-02", '{"type":7}'),
        (3, "2024-01-02", "[]"),
    ]
    lines = table(spark, "line_id bigint, hour timestamp, line string", rows)
    build_event_table(lines, str(tmp_path))
    events = event_table(spark, str(tmp_path))
    assert collect_rows(events.read(["2024-01-01"])) == [
        (
            1,
            utc("2024-01-01T23:00"),
            "ForkEvent",
            "",
            "/x/y",
            "",
            "x/y",
            utc("2020-01-01"),
        )
    ]
    assert collect_rows(events.read(["2024-01-02"])) == [
        (2, utc("2024-01-02"), *[None] * 6)
    ]
