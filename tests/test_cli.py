"""End-to-end CLI tests, from CSV ingestion to query results."""

from __future__ import annotations

import json
import uuid

import pytest

from tests.builders import (
    HEADER,
    SOME_UUID,
    csv_line,
    feed,
    record,
    requests,
    rows,
    values,
    write_file,
)
from tillhouse.cli import main


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command: str, *extra_args: str) -> int:
        return main(
            [
                arg.replace("@", f"{tmp_path}/")
                for arg in (*command.split(), *extra_args)
            ]
        )

    write_file(
        tmp_path / "sent/a.csv",
        HEADER,
        csv_line(SOME_UUID),
        csv_line("b"),
        csv_line("c", totalamount="0"),
    )
    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def new_catalog_args() -> str:
    return f"--database db_{uuid.uuid4().hex} --location @serving"


def test_refreshed_table_is_queryable_in_later_sessions(
    spark, run, stored, tmp_path, capsys
):
    assert run(f"refresh @sent @layers {new_catalog_args()}") == 0

    assert (
        run(f"lookup --id {SOME_UUID} --out @found --format json {new_catalog_args()}")
        == 0
    )
    (line,) = spark.read.text(str(tmp_path / "found")).collect()
    assert json.loads(line.value)["uniqueid"] == SOME_UUID

    assert run(f"lookup --last-name Nobody {new_catalog_args()}") == 3

    assert (
        run(
            f"sql --param city=Aue {new_catalog_args()}",
            "SELECT * FROM sales_by_city WHERE city = :city",
        )
        == 0
    )
    assert "25.0" in capsys.readouterr().out

    requests(spark, (None, "lindner"), ("x", None)).write.parquet(
        str(tmp_path / "requests")
    )
    assert run(f"resolve @requests --out @answers {new_catalog_args()}") == 0
    assert values(stored("answers"), "status") == [200, 200, 400]


def test_stage_and_feed_commands_run_individually(spark, run, stored, tmp_path):
    feed(spark, record(1, "c", 1, totalamount="5")).write.parquet(
        str(tmp_path / "feed")
    )
    commands = [
        "audit @sent --out @audit",
        "land @sent @bronze",
        "quarantine @bronze @lost",
        "silver @bronze @silver --bind name",
        "gate @feed @accepted @held",
        "totals @stored-totals --start-from @silver",
        "upsert @accepted @silver",
        "history @accepted @history",
        "totals @stored-totals --feed @accepted --out @totals",
        "gold @silver @gold",
        "stream gold @feed @gold @checkpoint",
        f"publish @gold {new_catalog_args()}",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert values(stored("audit"), "layout") == ["declared"]
    assert rows(stored("lost"), "uniqueid", "reason") == [("c", "not_positive")]
    assert values(stored("history"), "uniqueid") == ["c"]
    assert values(stored("totals"), "totalsales") == [30.0, 30.0]
    assert values(stored("serving/purchases"), "totalamount") == [5.0, 12.5, 12.5]


def test_schema_evolution_star_schema_and_erasure_commands(
    run, stored, tmp_path, caplog
):
    # The names and contact details are synthetic test data.
    lines = [
        f"{csv_line('b')},1,ada@example.org",
        f"{csv_line('d', firstname='Bo')},2,bo@example.org",
    ]
    write_file(tmp_path / "later/a.csv", f"{HEADER},telephone,email", *lines)
    assert run(f"refresh @sent @layers {new_catalog_args()}") == 0
    assert run(f"extend @later @layers --field Email {new_catalog_args()}") == 0
    assert values(stored("serving/purchases"), "email") == [
        None,
        "ada@example.org",
        "bo@example.org",
    ]

    assert run("star @layers/gold @star") == 0
    assert values(stored("star/dim_buyer"), "firstname") == ["Ada", "Bo"]

    assert run(f"refresh @later @layers --field email {new_catalog_args()}") == 0
    assert run(f"erase @layers ada lindner 1990-02-03 {new_catalog_args()}") == 0
    assert rows(stored("serving/purchases"), "uniqueid", "email") == [
        ("d", "bo@example.org")
    ]
    assert "bronze: 2 rows before the erasure, 1 after" in caplog.text


def test_streams_file_backlog_in_bounded_batches(run, stored, tmp_path):
    write_file(tmp_path / "sent/b.csv", HEADER, csv_line("d"))
    assert run("stream files @sent @bronze @checkpoint --batch-bytes 1") == 0
    assert (
        stored("bronze").count() == 4
        and len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 2
    )


def test_reports_run_by_name(run, stored, sample_dir):
    assert run("report reconcile_layers --out @report", sample_dir) == 0
    assert values(stored("report"), "stage") == ["bronze", "complete", "gold", "silver"]


def test_reports_reuse_refresh_column_binding_and_include_later_upserts(
    spark, run, stored, tmp_path
):
    write_file(tmp_path / "sent/shifted.csv", f"note,{HEADER}", f"x,{csv_line('d')}")
    feed(spark, record(1, "c", 1, totalamount="5")).write.parquet(
        str(tmp_path / "feed")
    )
    commands = [
        f"refresh @sent @layers --bind name --buckets 2 {new_catalog_args()}",
        "upsert @feed @layers/silver",
        "report reconcile_layers @layers --out @steps",
        "report sales_by_city @layers --out @sales",
        "report build_gold @layers --out @gold",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert rows(stored("steps").filter("stage = 'gold'")) == [("gold", 3, 1, 37.5)]
    assert rows(stored("sales")) == [("Aue", 42.5)]
    assert stored("gold").count() == 4


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("land @absent @bronze", "no delivery"),
        ("silver @sent @silver --min-percent 101", "3 of 3 rows"),
        (f"lookup --last-name O'Neil {new_catalog_args()}", "invalid_name"),
        (f"lookup --last-name Lindner {new_catalog_args()}", "Path does not exist"),
        ("audit @sent --out @sent", "not empty"),
        ("quarantine @sent @", "overlap"),
        ("gate @sent @sorted @sorted/held", "overlap"),
        ("publish @gold --jdbc", "JDBC url"),
    ],
    ids=[
        "missing-source",
        "gate",
        "lookup",
        "no-table",
        "used-output",
        "own-input",
        "nested-outputs",
        "no-database",
    ],
)
def test_failures_are_logged_and_return_exit_code_one(
    run, caplog, tmp_path, command, message
):
    assert run(command) == 1
    assert message in caplog.text and (tmp_path / "sent/a.csv").exists()
