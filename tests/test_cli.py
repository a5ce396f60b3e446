"""Tests for CLI commands, run in-process against the test Spark session."""

import shutil
from datetime import date

import pytest

from lakemetrics.cli import EXIT_DATA_QUALITY_ERROR, main
from lakemetrics.plans.stage import read_stage
from lakemetrics.plans.warehouse import store_reviews
from lakemetrics.schemas import LOAN_SNAPSHOTS, REVIEWS
from lakemetrics.session import PREFERRED_SETTINGS, build_session
from tests.builders import make_df, write_file
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(configure):
    """Run a command with options given as keywords, and return its exit status."""
    configure(PREFERRED_SETTINGS)

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags])

    return run_command


@pytest.fixture
def in_lake(lake) -> dict:
    return {"lake": lake.root, "namespace": lake.namespace}


@pytest.mark.parametrize(
    "line",
    [
        "track",
        "track --run-id 2021-13-01",
        "backfill --lake x --start 2021-05-24 --end 2021-05-23",
        "sql --lake x --text x --param no_value",
        "query no_such_query --data x",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())


def test_deployment_settings_take_precedence(spark, configure):
    key = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    configure(PREFERRED_SETTINGS | {key: "7"})
    assert build_session().conf.get(key) == "7"
    spark.conf.unset(key)
    assert build_session().conf.get(key) == PREFERRED_SETTINGS[key]


def test_loan_commands(spark, run, lake, in_lake, tmp_path):
    header = ",".join(LOAN_SNAPSHOTS.names)
    source = write_file(tmp_path / "in" / "a.csv", header, "1,,A,,,,2020-01-01")
    expected = [("A", 1, "2021-05-23")]
    assert run("track", input=source, output=tmp_path / "out", run_id="2021-05-23") == 0
    assert run("daily", source=source, run_date="2021-05-23", **in_lake) == 0
    assert run("backfill", start="2021-05-01", end="2021-05-31", **in_lake) == 0
    assert run("serve", save=tmp_path / "served", **in_lake) == 0
    for folder in ("out", "served"):
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / folder))) == expected
        )

    assert (
        run("dashboard", "forecast", param="days=2", save=tmp_path / "view", **in_lake)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "view")).count() == 2

    assert run("migrate-stage", old=lake.stage_tracker, new=tmp_path / "new") == 0
    assert (
        run(
            "intake",
            inbox=tmp_path / "in",
            target=tmp_path / "t",
            progress=tmp_path / "p",
        )
        == 0
    )
    for folder in ("new", "t"):
        assert spark.read.parquet(str(tmp_path / folder)).count() == 1


def test_upload_commands(spark, run, lake, in_lake, tmp_path):
    uploads = tmp_path / "uploads"
    write_file(uploads / "insert_date=2021-05-23" / "a.csv", "id,loan_category", "1,A")
    write_file(uploads / "insert_date=2021-05-24" / "a.csv", "id,loan_type", "1,B")
    assert (
        run("catch-up", uploads=uploads, start="2021-05-23", **in_lake)
        == EXIT_DATA_QUALITY_ERROR
    )
    assert run("publish-uploads", uploads=uploads, **in_lake) == EXIT_DATA_QUALITY_ERROR
    assert collect_sorted_rows(read_stage(spark, lake)) == [("A", 1, "2021-05-23")]
    write_file(uploads / "insert_date=2021-05-24" / "a.csv", "loan_category,id", "B,1")
    # Deliberately corrupt file: any run that rereads the completed partition would fail.
    write_file(uploads / "insert_date=2021-05-23" / "b.csv.gz", "not gzip")
    assert run("catch-up", uploads=uploads, start="2021-05-23", **in_lake) == 0
    assert collect_sorted_rows(read_stage(spark, lake)) == [
        ("A", 1, "2021-05-23"),
        ("B", 1, "2021-05-24"),
    ]

    assert (
        run(
            "check-uploads",
            uploads=uploads,
            start="2021-05-24",
            save=tmp_path / "files",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "files")).first()["has_category"]
    assert run("publish-uploads", uploads=uploads, start="2021-05-24", **in_lake) == 0
    assert run("reconcile", save=tmp_path / "differences", **in_lake) == 0
    assert spark.read.parquet(str(tmp_path / "differences")).isEmpty()


def test_schedule_and_maintenance_commands(spark, run, lake, in_lake, tmp_path):
    inbox = tmp_path / "inbox"
    for day in (23, 24, 25):
        partition_dir = inbox / f"insert_date=2021-05-{day}"
        write_file(
            partition_dir / "a.csv", "loan_id,customerid,loan_category", f"1,{day},A"
        )
    daily_options = {
        "source": inbox / "insert_date=2021-05-23" / "a.csv",
        "run_date": "2021-05-23",
    }
    assert run("daily", archive_to=tmp_path / "done", **daily_options, **in_lake) == 0
    scheduled_options = {
        "inbox": inbox,
        "run_date": "2021-05-25",
        "archive_to": tmp_path / "done",
        **in_lake,
    }
    assert run("scheduled", **scheduled_options) == EXIT_DATA_QUALITY_ERROR
    assert run("scheduled", "--with-missed-days", **scheduled_options) == 0
    assert not list(inbox.rglob("*.csv"))

    assert (
        run("archive", cutoff="2021-05-24", **in_lake) == run("repair", **in_lake) == 0
    )
    assert run("feed", **in_lake) == run("feed", refresh="2021-05-24", **in_lake) == 0
    assert run("erase", cutoff="2021-05-25", **in_lake) == 0
    assert run("loans", save=tmp_path / "loans", **in_lake) == 0
    loans_df = spark.read.parquet(str(tmp_path / "loans")).select("customerid", "zone")
    assert collect_sorted_rows(loans_df) == [
        (None, "archive"),
        (None, "raw"),
        (25, "raw"),
    ]


def test_warehouse_commands(spark, run, lake, in_lake, capsys):
    lines = ["header", "i1,a,mug,2,,1.5,7,Velmora", "too,short"]
    write_file(f"{lake.stage_purchases}/insert_date=2021-05-23/a.csv", *lines)
    store_reviews(make_df(spark, REVIEWS, [("7", True, "2021-05-23")]), lake, "first")
    assert run("setup", **in_lake) == run("load-purchases", **in_lake) == 0
    purchases = lake.table("user_purchase_staging")
    assert spark.table(purchases).count() == 2
    assert run("quarantine", "--strict", **in_lake) == EXIT_DATA_QUALITY_ERROR
    assert run("quarantine", **in_lake) == 0
    assert spark.table(purchases).count() == 1

    table = lake.table("user_behavior_metric")
    assert run("load-metric", **in_lake) == 0
    spark.sql(f"DROP TABLE {purchases}")
    sql = f"SELECT -amount_spent FROM IDENTIFIER(:t) NATURAL JOIN {purchases}"
    assert run("sql", text=sql, param=f"t={table}", **in_lake) == 0
    assert "-3.00000" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "datasets"),
    [
        ("merge-loans", {"source": "loan_snapshots"}),
        ("merge-spend --delivery first", {"source": "user_purchase"}),
        ("follow counts", {"inbox": "loan_snapshots"}),
        ("follow upload-counts", {"inbox": "loan_csv_lines"}),
        ("follow unique-purchases", {"inbox": "user_purchase"}),
        ("follow hourly-revenue", {"inbox": "user_purchase"}),
        (
            "follow-metric",
            {"purchases": "user_purchase", "reviews": "classified_movie_review"},
        ),
    ],
)
def test_table_commands(spark, run, awkward_dir, tmp_path, line, datasets):
    options = {"target": tmp_path / "table", "save": tmp_path / "result"}
    if line.startswith("follow"):
        options["progress"] = tmp_path / "progress"
    for option, dataset in datasets.items():
        options[option] = tmp_path / option
        options[option].mkdir()
        shutil.copy(f"{awkward_dir}/{dataset}.parquet", options[option])
    assert run(*line.split(), **options) == 0
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_query_accepts_parameters_and_saves_result(spark, run, awkward_dir, tmp_path):
    output_path = str(tmp_path / "trend")
    assert (
        run(
            "query",
            "category_trend",
            data=awkward_dir,
            param="end=2021-05-31",
            save=output_path,
        )
        == 0
    )
    dates_df = spark.read.parquet(output_path).select("insert_date").distinct()
    assert collect_sorted_rows(dates_df) == [(date(2021, 5, 31),)]
