import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starwake import cli
from tests.samples import (
    AS_OF,
    METADATA,
    make_lookup_client,
    read_csv_lines,
    make_found_body,
    write_hour_file,
)
from tests.support import table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with the named directories under ``tmp_path`` and return its stdout."""

    def run_command(command, dir_names, *extra_args):
        path_args = [f"--{name}={tmp_path / name}" for name in dir_names.split()]
        cli.main([command, f"--as-of={AS_OF}", *path_args, *extra_args])
        return capsys.readouterr().out

    return run_command


def test_hourly_publish_and_daily_commands(spark, run, tmp_path):
    write_hour_file(tmp_path / "archive", "2024-01-14-20", *["x/ghost"] * 30)
    table(spark, "repo_metadata", METADATA).write.parquet(str(tmp_path / "metadata"))
    unreachable_url = (tmp_path / "no-service").as_uri()

    assert "x/ghost" in run(
        "hourly", "archive store output", f"--lookup-url={unreachable_url}"
    )
    assert read_csv_lines(tmp_path / "output" / "site" / "latest")[1:] == [
        "x/ghost,30,,"
    ]
    assert run("publish", "output") == "2024-01-15\n"
    digest = run("daily", "store output metadata")
    assert "## Ghosts\n\n1. `x/ghost`: 30" in digest
    assert "## Fast growing\n\nNo entries." in digest
    assert (tmp_path / "output" / "report" / "2024-01-15.md").read_text() == digest


def test_maintenance_commands(run, tmp_path):
    write_hour_file(tmp_path / "archive", "2022-06-01-0", "a/a")
    (tmp_path / "cache").mkdir()
    cached_counts = pa.table({"repo_name": ["b/b"], "count": [4]})
    pq.write_table(cached_counts, tmp_path / "cache" / "2023-06-01-0.parquet")
    total_sql = "SELECT concat('total=', sum(count)) FROM hourly_counts"

    assert "filled" in run(
        "backfill", "archive store", "--since=2022-06-01", "--until=2022-06-02"
    )
    run("import-cache", "cache store")
    run("compact", "store")
    assert run("expire", "store") == "2022-06-01T00:00:00+00:00\n"
    assert "total=5" in run("sql", "store", total_sql)
    run("expire", "store", "--apply")
    assert "total=4" in run("sql", "store", total_sql)
    retired = run("retired", "store")
    assert (retired.count("/data/"), retired.count("/manifests/")) == (3, 3)


def test_hourly_applies_cli_options(run, tmp_path, monkeypatch):
    def echo_prompt(request):
        return f"{request['system_message']} {request['prompt']}"

    lookup_client = make_lookup_client(dict.fromkeys(["a/a", "b/b"], make_found_body()))
    monkeypatch.setattr(cli, "graphql_lookup", lambda endpoint: lookup_client)
    monkeypatch.setattr(cli, "chat_model", lambda endpoint, name: echo_prompt)
    write_hour_file(tmp_path / "archive", "2022-06-01-0", "two/years")
    write_hour_file(tmp_path / "archive", "2024-01-13-12", "a/a", "a/a", "b/b", "c/c")
    run("backfill", "archive store", "--since=2022-06-01", "--until=2022-06-02")

    options = (
        "lookup-url=x model-url=x model=alder keep-days=730 window-hours=48 size=2"
    )
    options += " summaries=1 template={repo_name}? system-message=Briefly:"
    run(
        "hourly", "archive store output", *(f"--{option}" for option in options.split())
    )
    published = [
        line.split(",")
        for line in read_csv_lines(tmp_path / "output" / "site" / "latest")
    ]
    assert [(row[0], row[-1]) for row in published[1:]] == [
        ("a/a", "Briefly: a/a?"),
        ("b/b", ""),
    ]
    assert "two/years" in run("sql", "store", "SELECT * FROM hourly_counts")


def test_model_option_requires_model_url(run):
    with pytest.raises(SystemExit):
        run("hourly", "archive store output", "--lookup-url=x", "--model=alder")
