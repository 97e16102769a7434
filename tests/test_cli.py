import pytest
from pyspark.errors import AnalysisException

from adtally import cli
from adtally.catalog import discover_queries
from adtally.plans.refresh import RAW_EVENTS_TABLE
from tests.support import get_data_dir


@pytest.fixture
def run(warehouse, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``@name`` expands to an input table path."""

    def run_command(line: str) -> str:
        paths = {
            "warehouse": warehouse.root,
            "out": tmp_path / "out",
            "data": get_data_dir("sf0.001"),
        }
        args = [
            f"{{data}}/{arg[1:]}.parquet" if arg.startswith("@") else arg
            for arg in line.split()
        ]
        cli.main([arg.format(**paths) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_job_output_table_can_be_used_as_downstream_source(run, warehouse):
    run(
        "prepare --warehouse {warehouse} --source @ad_reports --publishers @publishers --jobs @job_postings"
    )
    source_args = "--warehouse {warehouse} --source {warehouse}#prepared_events"
    assert run(f"refresh {source_args}").startswith(
        f"Took {warehouse.read(RAW_EVENTS_TABLE).count()} events"
    )
    assert run(f"backfill {source_args}").startswith("Took 0 events")
    assert "publisher_summary" in run("status --warehouse {warehouse}")
    assert "prepared_events" in run("show --warehouse {warehouse}").split()
    run("reset --warehouse {warehouse}")
    assert RAW_EVENTS_TABLE in run(
        "list-expired --warehouse {warehouse} --keep-versions 1"
    )


@pytest.mark.parametrize(
    ("table", "commands"),
    [
        (
            "source_events",
            [
                "import-source --source @tracking",
                "apply-writes --source @tracking_writes",
            ],
        ),
        ("rejected_messages", ["check-messages --source @event_messages"]),
        (
            "quarantined_events",
            ["screen-events --source @tracking", "gather-small-batches"],
        ),
        ("placement_summary", ["merge-placements --batch-id a --source @tracking"]),
        ("job_lifetimes", ["merge-job-lifetimes --batch-id a --source @tracking"]),
        ("active_job_sketches", ["merge-job-sketches --batch-id a --source @tracking"]),
        ("received_events", ["stream-messages --source @event_messages"]),
        (
            "corrected_publisher_totals",
            ["stream-corrected-totals --source @tracking_writes"],
        ),
        ("campaign_sliding_days", ["stream-campaign-days --source @tracking"]),
        ("job_flights", ["stream-flights --source @tracking"]),
        (
            "correction_feed",
            ["stream-corrections --source @tracking --writes @tracking_writes"],
        ),
        (
            "job_postings",
            [
                "import-jobs --source @job_postings",
                "merge-job-attributes --batch-id a --source @tracking_writes",
            ],
        ),
        (
            "daily_publisher_totals",
            [
                "store-daily-totals --source @tracking",
                "restate-days --batch-id a --source @tracking --writes @tracking_writes",
            ],
        ),
    ],
)
def test_commands_populate_target_tables(spark, run, tmp_path, table, commands):
    for command in (*commands, f"show {table} --output {{out}}"):
        run(f"{command} --warehouse {{warehouse}}")
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_query_does_not_overwrite_existing_output(run):
    run("query daily_stats --data {data} --output {out}")
    with pytest.raises(AnalysisException, match="already exists"):
        run("query hourly_stats --data {data} --output {out}")


def test_query_appends_with_custom_output_format(spark, run, tmp_path):
    for _ in range(2):
        run(
            "query high_water_mark --data {data} --append --output-format json --output-option path={out}"
        )
    assert spark.read.json(str(tmp_path / "out")).count() == 2


def test_lists_all_queries_with_descriptions(run):
    lines = [line.split(maxsplit=1) for line in run("list").splitlines()]
    assert [name for name, _ in lines] == list(discover_queries())


def test_report_accepts_as_of_date(spark, run, tmp_path):
    run("query kpi_overview --data {data} --as-of 1990-01-01 --output {out}")
    periods = (
        spark.read.parquet(str(tmp_path / "out")).filter("event_count > 0").collect()
    )
    assert [row.period_name for row in periods] == ["all"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("refresh --warehouse {warehouse}", "give --source"),
        (
            "refresh --warehouse {warehouse} --source @ad_reports",
            "lacks the columns publisher_name",
        ),
        ("query daily_stats --data {data} --as-of 2024-01-01", "does not take --as-of"),
    ],
)
def test_usage_errors(run, line, complaint):
    with pytest.raises(SystemExit, match=complaint):
        run(line)
