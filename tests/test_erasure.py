"""Tests for erasing a buyer from every layer. All names and contact details are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    HEADER,
    measure_bytes_read,
    csv_line,
    feed,
    make_raw_df,
    record,
    rows,
    values,
    write_file,
)
from tillhouse.operators.erasure import Buyer, drop_buyer_records
from tillhouse.plans import erasure
from tillhouse.plans.deliveries import upsert_silver
from tillhouse.plans.erasure import erase_buyer
from tillhouse.plans.refresh import LayerFolders, read_bronze_export, run_pipeline
from tillhouse.sources.catalog import create_scratch_store
from tillhouse.sources.csv_files import write_pieces
from tillhouse.sources.layers import read_layer
from tillhouse.sources.merges import MergedLayer

BUYER = Buyer("Quirin", "Straße", "1990-02-03")
FULL_HEADER = f"{HEADER},telephone,email"
BUYER_LINE = f"{csv_line('shared', firstname='Quirin', lastname='Straße', totalamount='1')},,q@example.org"
MISSPELT_BUYER_LINE = f"{csv_line('typo', firstname='Quirinn')},, Q@example.org"
OTHER_BUYER_LINE = (
    f"""{csv_line("shared", lastname='"Lindner"')},,ada@example.org,surplus"""
)


@pytest.fixture
def folders(tmp_path):
    return LayerFolders.under(str(tmp_path / "layers"))


@pytest.fixture
def store(spark):
    return create_scratch_store(spark)


@pytest.fixture
def refresh(spark, tmp_path, folders, store):
    return lambda **reader_options: run_pipeline(
        spark, str(tmp_path / "sent"), folders, store, 0, **reader_options
    )


def find_files_containing_buyer(*roots: Path | str) -> list[Path]:
    def read_content(path: Path) -> bytes:
        return (
            repr(pq.read_table(path).to_pylist()).encode()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )

    return [
        path
        for root in roots
        for path in Path(root).rglob("*")
        if path.is_file() and b"Quirin" in read_content(path)
    ]


def stop(*_, **__):
    raise InterruptedError


def test_erasure_matches_normalized_names_and_directly_linked_emails(
    spark, at_any_size
):
    buyer_fields = {"firstname": " QUIRIN ", "lastname": "strasse"}
    records_df = make_raw_df(
        spark,
        {**buyer_fields, "email": "Q@example.org "},
        {**buyer_fields, "email": "none"},
        buyer_fields,
        {"email": "q@example.org", "firstname": None},
        {"uniqueid": "no address", "email": "none"},
        {**buyer_fields, "uniqueid": "other day", "birthday": "1990-02-03 "},
        {**buyer_fields, "uniqueid": "no day", "birthday": None},
        *[{"uniqueid": "p0"}] * 2,
    )
    assert values(drop_buyer_records(records_df, BUYER), "uniqueid") == [
        "no address",
        "no day",
        "other day",
        "p0",
        "p0",
    ]


def test_erasure_preserves_other_lines_and_restores_deduplicated_record(
    spark, tmp_path, folders, store, refresh
):
    write_file(
        tmp_path / "sent/a.csv",
        f"\ufeff{FULL_HEADER}",
        BUYER_LINE,
        OTHER_BUYER_LINE,
        "",
        MISSPELT_BUYER_LINE,
        OTHER_BUYER_LINE,
        end="\r\n",
    )
    refresh()
    counts = erase_buyer(spark, BUYER, folders, store)
    assert counts == [
        ("bronze", 4, 2),
        ("silver", 2, 1),
        ("gold", 2, 1),
        ("serving", 2, 1),
    ]
    (part_file,) = Path(folders.bronze).rglob("*.txt")
    assert (
        part_file.read_bytes().decode()
        == f"\ufeff{FULL_HEADER}\r\n{OTHER_BUYER_LINE}\r\n\r\n{OTHER_BUYER_LINE}\r\n"
    )
    assert rows(store.read("sales_by_city")) == [("Aue", 12.5)]

    assert all(
        count.rows_before == count.rows_after
        for count in erase_buyer(spark, BUYER, folders, store)
    )
    assert part_file.exists() and refresh().rebuilt == ()
    assert find_files_containing_buyer(tmp_path / "layers", store.location) == []


def test_erasure_does_not_rescan_bronze_for_each_count(
    spark, tmp_path, folders, store, refresh
):
    export_path = tmp_path / "sent/a.csv"
    # Pad the extra field so that bytes read from the other layers are negligible compared with bronze.
    write_file(
        export_path, FULL_HEADER, BUYER_LINE, *[OTHER_BUYER_LINE + "x" * 10_000] * 200
    )
    refresh()

    def erase_and_count_scans() -> int:
        return round(
            measure_bytes_read(spark, lambda: erase_buyer(spark, BUYER, folders, store))
            / export_path.stat().st_size
        )

    assert erase_and_count_scans() <= 4
    assert erase_and_count_scans() == 2


@pytest.mark.parametrize(
    "reader",
    [{}, {"bind": "name"}, {"multiline": True}],
    ids=["position", "name", "multiline"],
)
def test_reported_counts_match_stored_layers(
    spark, at_any_size, tmp_path, folders, store, refresh, reader
):
    def count_stored_rows() -> list[int]:
        layer_dfs = (
            read_bronze_export(spark, folders),
            read_layer(spark, folders.silver),
            read_layer(spark, folders.gold),
        )
        return [df.count() for df in (*layer_dfs, store.read())]

    # Synthetic malformed lines.
    malformed_lines = [
        "",
        " ",
        "," * 13,
        "\ufeff",
        "short",
        csv_line(""),
        "," * 13 + "q@example.org",
    ]
    amount_lines = [
        csv_line(f"p{amount}", totalamount=amount) for amount in ("0", "NaN", "")
    ]
    write_file(
        tmp_path / "sent/a.csv",
        FULL_HEADER,
        BUYER_LINE,
        BUYER_LINE,
        MISSPELT_BUYER_LINE,
        *malformed_lines,
        *amount_lines,
        OTHER_BUYER_LINE,
        OTHER_BUYER_LINE,
    )
    write_file(
        tmp_path / "sent/b.csv",
        "\ufeff",
        FULL_HEADER,
        BUYER_LINE.removesuffix("q@example.org"),
        OTHER_BUYER_LINE,
    )
    write_file(tmp_path / "sent/c.csv")
    refresh(**reader)
    counts_before = count_stored_rows()
    counts = erase_buyer(spark, BUYER, folders, store)
    assert counts == list(
        zip(("bronze", "silver", "gold", "serving"), counts_before, count_stored_rows())
    )
    assert counts[0].rows_before - counts[0].rows_after == 5


def test_header_only_export_reports_zero_counts(
    spark, tmp_path, folders, store, refresh
):
    write_file(tmp_path / "sent/a.csv", FULL_HEADER)
    refresh()
    assert [count[1:] for count in erase_buyer(spark, BUYER, folders, store)] == [
        (0, 0)
    ] * 4


def test_erasure_preserves_line_order_across_part_files(
    spark, as_if_large, tmp_path, folders, store, refresh
):
    lines = [
        f"note,{FULL_HEADER}",
        *(f"x,{csv_line(f'p{n}') if n % 3 else BUYER_LINE}" for n in range(900)),
    ]
    write_file(tmp_path / "sent/a.csv", *lines)
    refresh(bind="name")
    assert erase_buyer(spark, BUYER, folders, store)[0] == ("bronze", 900, 600)
    part_files = sorted(
        Path(folders.bronze).rglob("*.txt"),
        key=lambda path: int(path.parts[-3].removeprefix("offset=")),
    )
    assert len(part_files) > 1
    assert "".join(map(Path.read_text, part_files)).splitlines() == [
        line for line in lines if BUYER_LINE not in line
    ]


def test_erasure_preserves_values_of_other_multiline_records(
    spark, tmp_path, folders, store, refresh
):
    multiline_record = csv_line(
        "broken", addresszipcity='"1 Aue\n""back door"",\r\n left "'
    )
    write_file(
        tmp_path / "sent/a.csv",
        FULL_HEADER,
        BUYER_LINE.replace("01067 Aue", '"1\nAue"'),
        multiline_record,
    )
    refresh(multiline=True)
    expected = rows(read_bronze_export(spark, folders).filter("uniqueid = 'broken'"))
    erase_buyer(spark, BUYER, folders, store)
    assert rows(read_bronze_export(spark, folders)) == expected and len(expected) == 1


def test_erasure_resumes_after_interruption_leaves_bronze_empty(
    spark, tmp_path, folders, store, refresh, monkeypatch
):
    write_file(
        tmp_path / "sent/a.csv",
        FULL_HEADER,
        BUYER_LINE,
        MISSPELT_BUYER_LINE,
        OTHER_BUYER_LINE,
    )
    refresh()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            erasure,
            "write_pieces",
            lambda lines_df, dest, **_: stop(write_pieces(lines_df.limit(0), dest)),
        )
        erase_buyer(spark, BUYER, folders, store)
    erase_buyer(spark, BUYER, folders, store)
    assert (
        values(read_bronze_export(spark, folders), "firstname")
        == values(store.read(), "firstname")
        == ["Ada"]
    )
    assert sorted(path.name for path in (tmp_path / "layers").iterdir()) == [
        "bronze",
        "gold",
        "silver",
    ]


def test_erasure_requires_drop_merges_to_purge_staged_records(
    spark, tmp_path, folders, store, refresh, monkeypatch
):
    write_file(tmp_path / "sent/a.csv", FULL_HEADER, BUYER_LINE)
    refresh()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergedLayer, "_publish", stop)
        upsert_silver(feed(spark, record(1, "later", 1)), folders.silver)
    with pytest.raises(ValueError, match="nothing was erased"):
        erase_buyer(spark, BUYER, folders, store)
    assert find_files_containing_buyer(
        f"{folders.silver}.merges"
    ) and find_files_containing_buyer(folders.bronze)

    assert [
        count.rows_after
        for count in erase_buyer(spark, BUYER, folders, store, drop_merges=True)
    ] == [0] * 4
    assert find_files_containing_buyer(tmp_path / "layers", store.location) == []
