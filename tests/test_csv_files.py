"""Tests for ingesting, reading and auditing CSV files, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.builders import HEADER, csv_line, rows, values, write_file
from tillhouse.schema import DECLARED_FIELDS
from tillhouse.session import session_settings
from tillhouse.sources.csv_audit import audit_csv_layouts
from tillhouse.sources.csv_files import land_raw, scan_csv, scan_verbatim


def reconstruct_ingested_files(bronze_dir: Path) -> dict[str, bytes]:
    files: dict[str, bytes] = {}
    for part_file in sorted(
        bronze_dir.glob("offset=*/*/part-*"),
        key=lambda path: int(path.parts[-3].removeprefix("offset=")),
    ):
        name = unquote(part_file.parent.name.removeprefix("source_file="))
        files[name] = files.get(name, b"") + part_file.read_bytes()
    return files


def random_lines(seed: int, count: int) -> list[str]:
    # Synthetic text that exercises CSV edge cases.
    rng = random.Random(seed)

    def generate_line() -> str:
        field_count = rng.randrange(2, 16)
        fields = [
            "".join(rng.choices('ab ,"\\\t#ü😀', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        return buffer.getvalue()

    return [generate_line() for _ in range(count)]


@pytest.fixture
def delivery(tmp_path: Path) -> Path:
    source_dir = tmp_path / "sent 100%"
    write_file(
        source_dir / "plain.csv",
        HEADER,
        *random_lines(1, 1500),
        HEADER,
        "",
        " \t",
        "," * 11,
    )
    write_file(
        source_dir / "north/März +1.csv",
        "",
        " ",
        HEADER.upper() + ",Email",
        *random_lines(2, 50),
        end="\r\n",
    )
    write_file(
        source_dir / "north/007",
        ",".join(["note", " Price ", *DECLARED_FIELDS[:0:-1]]),
        *random_lines(3, 900),
    )
    write_file(source_dir / "header.csv", HEADER)
    return source_dir


def expected_records(source_dir: Path, bind: str) -> list[tuple]:
    records = []
    for path in filter(Path.is_file, source_dir.rglob("*")):
        header, *data_rows = csv.reader(
            line for line in path.read_text("utf-8").split("\n") if line.strip(" \t")
        )
        column_names = (
            [name.strip().lower() for name in header]
            if bind == "name"
            else list(DECLARED_FIELDS)
        )
        for fields in data_rows:
            first_value_by_column = dict(
                reversed(list(zip(column_names, fields + [""] * len(column_names))))
            )
            field_values = (
                first_value_by_column.get(name) or None for name in DECLARED_FIELDS
            )
            records.append((str(path.relative_to(source_dir)), *field_values))
    return sorted(records, key=repr)


def test_ingestion_preserves_bytes_in_order(spark, at_any_size, delivery, tmp_path):
    (delivery / "latin1.csv").write_bytes("Stückzahl\n".encode("latin-1"))
    write_file(delivery / "marked.csv", *["\ufeff" + HEADER] * 400)
    source_files = {
        str(path.relative_to(delivery)): path.read_bytes()
        for path in delivery.rglob("*")
        if path.is_file()
    }
    for _ in range(2):
        land_raw(spark, str(delivery), str(tmp_path / "bronze"))
        assert reconstruct_ingested_files(tmp_path / "bronze") == source_files


def test_bom_is_preserved_in_raw_text_but_stripped_from_header(spark, tmp_path):
    write_file(tmp_path / "sent/a.csv", "\ufeffuniqueid", "a")
    land_raw(spark, str(tmp_path / "sent"), str(tmp_path / "bronze"))
    assert values(scan_verbatim(spark, str(tmp_path / "bronze")), "line_text") == [
        "a",
        "\ufeffuniqueid",
    ]
    assert values(
        scan_csv(spark, str(tmp_path / "bronze"), bind="name"), "uniqueid"
    ) == ["a"]


@pytest.fixture(params=["1", "4m"], ids=["large-files", "small-files"])
def at_any_file_size(request, spark):
    with session_settings(spark, {"spark.sql.files.openCostInBytes": request.param}):
        yield


def test_ingestion_detects_boms_and_empty_files_at_any_file_size(
    spark, as_if_large, at_any_file_size, tmp_path
):
    # Synthetic edge cases for file names and contents.
    bom = "\ufeff".encode()
    source_dir = tmp_path / "sent 100%"
    terminated_files = {
        "plain.csv": b"a\n" + bom + b"b\n",
        "north/März +1 %41 offset=7.csv": bom + b"a\r\n",
        "007": (bom + HEADER.encode() + b"\n") * 400,
        "blank.csv": b"\n",
        "marked blank.csv": bom + b"\n",
        "twice.csv": bom + bom + b"a\n",
        "half.csv": bom[:2] + b"\n",
    }
    unterminated_files = {
        "no bytes.csv": b"",
        "only a mark.csv": bom,
        "short.csv": b"a",
        "marked short.csv": bom + b"a",
    }
    (source_dir / "north").mkdir(parents=True)
    for name, content in (terminated_files | unterminated_files).items():
        (source_dir / name).write_bytes(content)

    land_raw(spark, str(source_dir), str(tmp_path / "bronze"))
    land_raw(spark, str(tmp_path / "bronze"), str(tmp_path / "copy"))
    expected = (
        terminated_files
        | {name: content + b"\n" for name, content in unterminated_files.items()}
        | {"only a mark.csv": b"\n"}
    )
    assert (
        reconstruct_ingested_files(tmp_path / "bronze")
        == reconstruct_ingested_files(tmp_path / "copy")
        == expected
    )
    land_raw(spark, str(source_dir / "007"), str(tmp_path / "single"))
    assert reconstruct_ingested_files(tmp_path / "single") == {
        "007": terminated_files["007"]
    }


def test_ingestion_decompresses_gzip_including_empty_files(
    spark, at_any_file_size, tmp_path
):
    write_file(tmp_path / "sent/a.csv", "\ufeffa")
    (tmp_path / "sent/b.csv.gz").write_bytes(gzip.compress(b"b\n"))
    (tmp_path / "sent/c.csv.gz").write_bytes(gzip.compress(b""))
    land_raw(spark, str(tmp_path / "sent"), str(tmp_path / "bronze"))
    assert reconstruct_ingested_files(tmp_path / "bronze") == {
        "a.csv": "\ufeffa\n".encode(),
        "b.csv.gz": b"b\n",
        "c.csv.gz": b"\n",
    }


def test_zero_byte_file_is_ingested_and_audited_as_empty(spark, tmp_path):
    write_file(tmp_path / "sent/a.csv", HEADER)
    write_file(tmp_path / "sent/no bytes.csv")
    land_raw(spark, str(tmp_path / "sent"), str(tmp_path / "bronze"))
    for directory in ("sent", "bronze"):
        audit_df = audit_csv_layouts(spark, str(tmp_path / directory))
        assert rows(audit_df) == [
            ("a.csv", "declared", 12, 0, 0, 0),
            ("no bytes.csv", "empty", 0, 0, 0, 0),
        ]


@pytest.mark.parametrize("name", ["_b.csv", "north/.b.csv", "_late"])
def test_ingestion_rejects_hidden_file_and_reports_its_name(
    spark, delivery, tmp_path, name
):
    write_file(delivery / "_SUCCESS")
    write_file(delivery / name, HEADER, csv_line("b"))
    with pytest.raises(ValueError, match=f"renamed: [^,]*/{name}$"):
        land_raw(spark, str(delivery), str(tmp_path / "bronze"))
    assert not (tmp_path / "bronze").exists()


@pytest.mark.parametrize("bind", ["position", "name"])
def test_each_non_blank_line_yields_one_record(spark, tmp_path, bind):
    # Synthetic malformed lines.
    write_file(
        tmp_path / "a.csv",
        "\v\f",
        HEADER,
        "\x1a",
        'g,"h\ri",j',
        "wide" + ",x" * 21_000,
        " \r",
        end="\r\n",
    )
    assert rows(
        scan_csv(spark, str(tmp_path), bind=bind), "uniqueid", "firstname", "lastname"
    ) == [
        ("\x1a", None, None),
        ("g", "h\ri", "j"),
        ("wide", "x", "x"),
    ]
    assert rows(audit_csv_layouts(spark, str(tmp_path))) == [
        ("a.csv", "declared", 12, 3, 2, 1)
    ]


def test_ingestion_splits_large_file_into_multiple_partitions(
    spark, as_if_large, delivery, tmp_path
):
    land_raw(spark, str(delivery / "plain.csv"), str(tmp_path / "bronze"))
    assert len(list(tmp_path.glob("bronze/offset=*/source_file=plain.csv"))) > 2


def test_max_records_per_file_does_not_drop_lines(spark, tmp_path):
    write_file(tmp_path / "sent.csv", HEADER, *map(csv_line, "abcde"))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        land_raw(spark, str(tmp_path / "sent.csv"), str(tmp_path / "bronze"))
    assert values(scan_csv(spark, str(tmp_path / "bronze")), "uniqueid") == list(
        "abcde"
    )


def test_ingestion_overwrites_existing_data(spark, delivery, tmp_path):
    land_raw(spark, str(delivery), str(tmp_path / "bronze"))
    land_raw(spark, str(delivery / "header.csv"), str(tmp_path / "bronze"))
    assert list(reconstruct_ingested_files(tmp_path / "bronze")) == ["header.csv"]


def test_missing_or_empty_source_leaves_bronze_unchanged(spark, delivery, tmp_path):
    land_raw(spark, str(delivery), str(tmp_path / "bronze"))
    files_before = reconstruct_ingested_files(tmp_path / "bronze")
    (tmp_path / "empty").mkdir()
    for source in ("absent", "empty"):
        with pytest.raises(FileNotFoundError):
            land_raw(spark, str(tmp_path / source), str(tmp_path / "bronze"))
    assert reconstruct_ingested_files(tmp_path / "bronze") == files_before


def test_ingestion_rejects_overlapping_source_and_destination(spark, delivery):
    for dest in (delivery, delivery.parent, delivery / "bronze"):
        with pytest.raises(ValueError, match="overlap"):
            land_raw(spark, str(delivery), str(dest))


@pytest.mark.parametrize("bind", ["position", "name"])
def test_parsed_records_match_before_and_after_ingestion(
    spark, at_any_size, delivery, tmp_path, bind
):
    land_raw(spark, str(delivery), str(tmp_path / "bronze"))
    for directory in (delivery, tmp_path / "bronze"):
        assert sorted(
            rows(scan_csv(spark, str(directory), bind=bind)), key=repr
        ) == expected_records(delivery, bind)


@pytest.mark.parametrize("bind", ["position", "name"])
def test_malformed_quoting_does_not_affect_other_lines(spark, tmp_path, bind):
    # Synthetic malformed lines.
    write_file(
        tmp_path / "broken.csv", HEADER, 'a,"open', 'b,"x"y,z', '"', csv_line("good")
    )
    ids = values(scan_csv(spark, str(tmp_path), bind=bind), "uniqueid")
    assert len(ids) == 4 and "good" in ids


@pytest.mark.parametrize("end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_multiline_mode_preserves_embedded_line_breaks(
    spark, as_if_large, tmp_path, end
):
    address = "01067 Aue\nHof\r\n\rTor"
    lines = [csv_line(f"p{i}", addresszipcity=f'"{address}"') for i in range(900)]
    write_file(tmp_path / "sent/export.csv", HEADER, *lines, end=end)
    land_raw(spark, str(tmp_path / "sent"), str(tmp_path / "bronze"), multiline=True)
    records_df = scan_csv(spark, str(tmp_path / "bronze"), multiline=True)
    assert (
        rows(records_df, "addresszipcity", "purchasetype")
        == [(address, "Online")] * 900
    )


def test_multiline_mode_handles_different_line_endings_across_files(spark, tmp_path):
    line = csv_line("a", addresszipcity='"01067 Aue\nHof"')
    write_file(tmp_path / "lf.csv", HEADER, line, line)
    write_file(tmp_path / "crlf.csv", HEADER, line, line, end="\r\n")
    records_df = scan_csv(spark, str(tmp_path), bind="name", multiline=True)
    assert (
        rows(records_df, "addresszipcity", "purchasetype")
        == [("01067 Aue\nHof", "Online")] * 4
    )


def test_audit_classifies_each_file_layout(spark, at_any_size, tmp_path):
    record = csv_line("a", lastname='"Lind, jun."')
    write_file(
        tmp_path / "declared",
        "",
        HEADER.upper(),
        *[record] * 900,
        "a,b",
        record + ",",
        " ",
    )
    write_file(tmp_path / "empty", "", "  ")
    write_file(tmp_path / "extra", HEADER + ',"a,b"', record)
    write_file(tmp_path / "missing", HEADER.replace("salestax,", ""))
    write_file(tmp_path / "shifted", "email," + HEADER)
    assert rows(audit_csv_layouts(spark, str(tmp_path))) == [
        ("declared", "declared", 12, 902, 1, 1),
        ("empty", "empty", 0, 0, 0, 0),
        ("extra", "extra_fields", 13, 1, 1, 0),
        ("missing", "missing_fields", 11, 0, 0, 0),
        ("shifted", "shifted", 13, 0, 0, 0),
    ]
