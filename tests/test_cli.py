"""End-to-end CLI tests, from CSV input to windowed scoring results."""

import logging
import random
import re
import shlex
import signal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests import samples
from tests.comparing import assert_rows_equal
from tidemark import cli
from tidemark.cli.common import run_streaming_job
from tidemark.jobs.archive import read_window_counts
from tidemark.plans.catalog import get_queries_by_name
from tidemark.sources.census_csv import HEADER

NUM_RECORDS = 300
LABEL_MAPPING = {"low": "<=50K", "high": ">50K"}


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Create a directory containing a synthetic census CSV file with non-default label values."""
    base_dir = tmp_path_factory.mktemp("site")
    rng = random.Random(1)
    records = (samples.make_random_person(rng) for _ in range(NUM_RECORDS))
    lines = (
        samples.to_csv_line(record | {"label": LABEL_MAPPING[record["label"]]})
        for record in records
    )
    (base_dir / "census.csv").write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    return base_dir


@pytest.fixture(scope="module")
def ingested(spark, site):
    cli.execute(spark, f"replay {site}/census.csv {site}/posts --topic people".split())
    cli.execute(spark, f"ingest {site}/posts {site}/ingested".split())
    return site / "ingested"


@pytest.fixture
def command(spark, caplog):
    """Return a function that runs a CLI command and returns its log output."""

    def run_command(command_line: str) -> str:
        caplog.clear()
        with caplog.at_level(logging.INFO, "tidemark"):
            cli.execute(spark, shlex.split(command_line))
        return "\n".join(caplog.messages)

    return run_command


def test_prepare_train_validate_retrain_and_score(spark, command, site, ingested):
    output = command(f"prepare {site}/census.csv {site}/prepared --classes <=50K >50K")
    assert "Labels in index order: <=50K, >50K" in output

    path_args = f"{site}/prepared {site}/models"
    assert (
        command(f"model {path_args} --only train --rounds 2 --folds 0")
        == "Saved model version 1"
    )
    output = command(f"model {path_args} --only validate")
    assert all(
        title in output
        for title in ("label index 1", "Parameters of model version 1", "match_pct")
    )
    assert "minInstancesPerNode" in output

    assert (
        command(f"retrain {path_args} {ingested}/log --topic people --rounds 1")
        == "Saved model version 2"
    )
    output = command(
        f"score {ingested}/log {site}/models {site}/scoring --topics people --start earliest --once"
    )
    assert all(
        message in output for message in ("started", "Newest windows", "terminated")
    )
    num_scored, num_matched = spark.sql(
        "SELECT sum(n), sum(sum_matched) FROM window_hits"
    ).first()
    assert num_scored == NUM_RECORDS and num_matched >= 0.8 * NUM_RECORDS
    assert not spark.streams.active


def test_grid_search_covers_all_hyperparameters_and_better_challenger_is_promoted(
    command, site, ingested, tmp_path
):
    command(f"prepare {site}/census.csv {tmp_path} --classes <=50K >50K")
    grid = "--rounds 1 --max-depth 1 --max-bins 8 --step-size 0.5 --min-gain 0 0.25"
    output = command(f"model {tmp_path} {tmp_path}/models {grid} --folds 2").partition(
        "Cross-validated settings"
    )[2]
    grid_points = [line.split()[:5] for line in output.splitlines()[2:4]]
    assert grid_points == [["1", "1", "8", "0.5", gain] for gain in ("0.0", "0.25")]

    output = command(
        f"challenge {tmp_path} {tmp_path}/models {ingested}/log --topic people --rounds 2 --max-depth 4"
    )
    assert "The challenger wins as version 2" in output
    output = command(f"predict {site}/census.csv {tmp_path}/models {tmp_path}/outcomes")
    assert output.split()[-2:] == ["scored", str(NUM_RECORDS)]


def test_trim_applies_retention_and_compaction(command, ingested, tmp_path):
    assert (
        command(f"trim {ingested}/log {tmp_path} --cutoff 2000-01-01")
        == f"Kept {NUM_RECORDS} entries"
    )
    assert (
        command(
            f"trim {tmp_path}/000001 {tmp_path} --cutoff 2000-01-01 --compact people"
        )
        == "Kept 1 entries"
    )


def test_ingest_lists_only_topics_with_new_posts(command, site, ingested, tmp_path):
    row_counts = [
        command(f"ingest {site}/posts {tmp_path} --rows 4").count('{"age":')
        for _ in range(2)
    ]
    assert row_counts == [4, 0]


def test_inspect_and_load(spark, command, site, tmp_path):
    dtypes = dict(
        line.split()
        for line in command(f"inspect {site}/census.csv").splitlines()[2:17]
    )
    assert (dtypes["age"], dtypes["hours-per-week"], dtypes["label"]) == (
        "int",
        "double",
        "string",
    )
    command(f"load {site}/census.csv {tmp_path}")
    assert (
        spark.read.parquet(f"{tmp_path}/000001/outcome=loaded").count() == NUM_RECORDS
    )


@pytest.mark.parametrize("option", ["", "--memory '1 minute'"])
def test_distinct_writes_all_unique_records(spark, command, ingested, tmp_path, option):
    batch_size_option = "--source-option maxFilesPerTrigger 4"
    command(
        f"distinct {ingested}/log {tmp_path} --start earliest --once {batch_size_option} {option}"
    )
    assert (
        spark.read.option("recursiveFileLookup", "true")
        .parquet(f"{tmp_path}/rows")
        .count()
        == NUM_RECORDS
    )


@pytest.mark.parametrize("job", ["tail", "count"])
def test_subscribers_skip_backlog_by_default(spark, command, ingested, tmp_path, job):
    assert "terminated" in command(f"{job} {ingested}/log {tmp_path} --once")
    assert spark.read.schema("msg_key string").parquet(f"{tmp_path}/rows").isEmpty()


def test_streaming_ingest_listing_repair_and_backfill(
    spark, command, site, ingested, tmp_path
):
    command(f"ingest-stream {site}/posts {tmp_path} --once")
    assert (
        command(f"messages {tmp_path}/store --topic people --rows 3").count('{"age":')
        == 3
    )
    assert command(f"repair {ingested}/log {tmp_path}/store") == "Inserted 0 messages"
    assert (
        command(f"repair {ingested}/log {tmp_path}/new-store")
        == f"Inserted {NUM_RECORDS} messages"
    )
    command(f"backfill {tmp_path}/log {tmp_path}/windows --classes <=50K >50K")
    assert_rows_equal(
        read_window_counts(spark, f"{tmp_path}/windows").select("topic", "n_complete"),
        [("people", NUM_RECORDS)],
    )


def test_backfill_with_missing_log_path_preserves_existing_partitions(
    spark, command, odd_tables, tmp_path
):
    command(f"backfill {odd_tables}/log_records.parquet {tmp_path}/windows")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        command(f"backfill {tmp_path}/mistyped {tmp_path}/windows --days 2025-03-29")
    assert (
        not read_window_counts(spark, f"{tmp_path}/windows")
        .filter("window_day = '2025-03-29'")
        .isEmpty()
    )


def test_load_and_merge_topics(command, odd_tables, tmp_path):
    requests_path = f"{odd_tables}/topic_requests.parquet"
    assert "<new/>" in command(f"load-topics {requests_path} {tmp_path}/topics")
    output = command(
        f"merge-topics {requests_path} {tmp_path}/topics {tmp_path}/quarantine"
    )
    assert "&lt;new&#x2F;&gt;" in output and "Census" not in output


def test_named_query_and_chain(spark, command, odd_tables, tmp_path):
    assert "indexed_label" in command(
        f"query {odd_tables} label_index --output {tmp_path}/labels"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/labels")
        .filter("indexed_label = 0")
        .first()
        .label
        == "low"
    )
    assert "published" in command(f"chain {odd_tables} {tmp_path}/chain --rounds 1")


def test_every_named_query_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE)) == sorted(
        get_queries_by_name()
    )


@pytest.mark.parametrize(
    "arguments", [["load-topics", "requests"], ["load-topics", "requests", " "], []]
)
def test_missing_path_argument_is_rejected_before_spark_starts(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: tidemark" in capsys.readouterr().err


def test_sigterm_stops_streaming_job_gracefully():
    job = mock.Mock(
        **{"wait.side_effect": lambda _seconds: signal.raise_signal(signal.SIGTERM)}
    )
    run_streaming_job(job, once=False)
    assert [name for name, *_ in job.method_calls] == ["start", "wait", "stop"]
    assert signal.getsignal(signal.SIGTERM) == signal.SIG_DFL
