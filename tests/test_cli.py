import pytest

from tallyhouse import cli
from tests.samples import write_poll, video
from tests.support import get_file_mtimes, collect_tuples


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(args)


def test_runs_job_and_shows_reports(run, folders, capsys):
    write_poll(folders.raw, 1, 1, [video("a")])
    write_poll(folders.raw, 2, 2, [video(None)])
    run("ingest_video_batches", "--raw", folders.raw, "--cleaned", folders.cleaned)
    assert get_file_mtimes(f"{folders.cleaned}/video_snapshots.parquet")
    run("show_reports", "--lake", folders.cleaned)
    stdout = capsys.readouterr().out
    assert "video_snapshots/rejected_batches: 1 rows" in stdout and "null_id" in stdout


def test_database_is_required_only_for_serving_jobs(run, folders):
    run("follow_video_batches", "--landing", folders.raw, "--output", folders.output)
    with pytest.raises(RuntimeError, match="serving.url"):
        run("load_share_export", "--export", folders.raw)


def test_query_prints_or_writes_results_without_overwriting(
    spark, run, data_dir, folders, capsys
):
    query_args = ("query", "party_share_change", "--data", data_dir, "--year", "2017")
    run(*query_args, "--where", "partei IS NULL")
    assert capsys.readouterr().out.count("2017") == 1
    run(*query_args, "--output", folders.output)
    assert set(
        collect_tuples(spark.read.parquet(folders.output).select("wahljahr"))
    ) == {(2017,)}
    with pytest.raises(Exception, match="already exists"):
        run(*query_args, "--output", folders.output)


@pytest.mark.parametrize("raw", [[], ["--raw", " "]], ids=["absent", "blank"])
def test_job_requires_raw_path(raw, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["refresh_channels", *raw, "--cleaned", "cleaned", "--output", "output"]
        )
    assert "--raw" in capsys.readouterr().err.splitlines()[-1]


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    commands = [[job.__name__] for job in cli.JOBS] + [
        ["query", name] for name in cli.QUERIES
    ]
    for command in [[], ["query"], *commands]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert capsys.readouterr().out.startswith("usage: tallyhouse")
