"""Test CSV ingestion and the output store. All files and malformed values are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.compare import assert_same_rows, collect_records
from tests.inputs import make_raw_line, make_raw_df
from tillprint.sources.csv_folder import ingest_csv_folder, read_csv_folder
from tillprint.sources.store import CSV_OPTIONS, REPLACED_MARKER
from tillprint.sources.tables import MissingInputError, read_table

HEADERS = [
    "Invoice No.",
    "STOCK_CODE",
    "Description",
    "Quantity",
    "Invoice Date",
    "Price £",
    "customer-id",
    "Country",
]
CELLS = [
    "1",
    "10001",
    "RED KITE",
    "2.0",
    "2011-01-10 09:00",
    " 1.5 ",
    "7",
    "United Kingdom",
]


def test_csv_round_trip_preserves_values(spark, store, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        'a "b", c',
        "x\ny",
        "x\r\ny\r",
        "\\",
        '\\"',
        "\t木 ",
        "#1",
        "NULL",
        "z" * 9000,
    ]
    lines = [
        make_raw_line(
            text or "", description=text, country=text, source_sheet="a/b [1]"
        )
        for text in texts
    ]
    lines.append(
        make_raw_line(
            when="2010-10-17 00:30:00.000123",
            quantity=-(2**63),
            price=0.1 + 0.2,
            source_sheet="a/b [1]",
        )
    )
    lines.append(
        make_raw_line(
            quantity=None, price=None, customer_id=None, source_sheet="a/b [1]"
        )
    )
    make_raw_df(spark, lines).drop("raw_row_id", "source_sheet").write.options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(str(tmp_path / "csv" / "source_sheet=a%2Fb [1]"))
    assert_same_rows(
        collect_records(ingest_csv_folder(store, str(tmp_path / "csv"))), lines
    )


def write_export(
    folder, name: str, *rows: list[str], ending: str = "\n", mark: str = ""
) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(
        (mark + "".join(",".join(row) + ending for row in rows)).encode()
    )


def test_csv_exports_may_differ_in_headers_and_line_endings(spark, tmp_path):
    fields = [
        "1",
        "10001",
        "RED KITE",
        "2",
        "2011-01-10 09:00:00",
        "1.5",
        "7",
        "United Kingdom",
    ]
    write_export(tmp_path, "desk/1.csv", HEADERS, fields, ending="\r\n", mark="\ufeff")
    write_export(
        tmp_path,
        "web/1.csv",
        ["", *HEADERS[::-1], "Country"],
        ["note", *fields[::-1], "ignored"],
    )
    write_export(tmp_path, "100% C++/1.csv", HEADERS, fields, ending="\r\n")
    expected = [
        make_raw_line(source_sheet=name) for name in ("desk", "web", "100% C++")
    ]
    assert_same_rows(collect_records(read_csv_folder(spark, str(tmp_path))), expected)


def test_csv_read_fails_on_missing_files_missing_columns_and_malformed_rows(
    spark, tmp_path
):
    with pytest.raises(MissingInputError, match="No CSV exports"):
        read_csv_folder(spark, str(tmp_path / "absent"))
    write_export(tmp_path, "short/desk/0.csv", HEADERS)
    write_export(tmp_path, "short/desk/1.csv", HEADERS[:-1])
    with pytest.raises(ValueError, match="desk/1.csv lacks country"):
        read_csv_folder(spark, str(tmp_path / "short"))
    write_export(tmp_path, "ragged/desk/1.csv", ["", *HEADERS], [""] * 12)
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv_folder(spark, str(tmp_path / "ragged")).collect()


def test_csv_header_and_line_ending_are_detected_per_file(spark, tmp_path):
    def make_row(invoice_no: int) -> list[str]:
        return [
            str(invoice_no),
            "10001",
            "RED KITE",
            "2",
            "2011-01-10 09:00:00",
            "1.5",
            "7",
            "United Kingdom",
        ]

    write_export(
        tmp_path, "desk/1.csv", ["", *HEADERS], ["0", *make_row(0)], ending="\r\n"
    )
    write_export(
        tmp_path, "desk/2.csv", ["", *HEADERS], ["0", *make_row(1)], ["1", *make_row(2)]
    )
    write_export(
        tmp_path, "desk/3.csv", ["", *HEADERS[::-1]], ["0", *make_row(3)[::-1]]
    )
    write_export(tmp_path, "desk/4 [copy].csv", HEADERS, make_row(4), ending="\r\n")
    write_export(tmp_path, "desk/5.csv", HEADERS, make_row(5), make_row(6), ending="\r")
    write_export(
        tmp_path,
        "desk/6.csv",
        ['"a ""long""\nnote"', *HEADERS],
        ["", *make_row(7)],
        ending="\r\n",
    )
    write_export(tmp_path, "desk/7.csv")
    expected = [
        make_raw_line(str(invoice_no), source_sheet="desk") for invoice_no in range(8)
    ]
    assert_same_rows(collect_records(read_csv_folder(spark, str(tmp_path))), expected)


def test_store_overwrites_tables_and_rejects_incomplete_ones(spark, store, tmp_path):
    store.write("numbers", spark.range(5))
    assert (
        store.write("numbers", spark.range(2)).count()
        == store.read("numbers").count()
        == 2
    )
    store.write_text("half/part-0.parquet", "")
    with pytest.raises(MissingInputError, match="half is missing or incomplete"):
        store.read("half")
    with pytest.raises(MissingInputError, match="raw_transactions is missing"):
        read_table(spark, str(tmp_path), "raw_transactions")


def test_overwrite_preserves_old_outputs_on_failure_and_archives_them_on_success(
    spark, store
):
    store.write("numbers", spark.range(5))
    with pytest.raises(Exception, match="broken on purpose"):
        store.write(
            "numbers",
            spark.range(3).filter("id < 2 OR raise_error('broken on purpose') IS NULL"),
        )
    with pytest.raises(ValueError), store.revising() as staging_store:
        staging_store.write("numbers", spark.range(1))
        staging_store.write_text("note.txt", "never published")
        raise ValueError("the draft is invalid")
    assert store.read("numbers").count() == 5 and [
        path.name for path in Path(store.root).iterdir()
    ] == ["numbers"]
    assert store.write("numbers", store.read("numbers").filter("id > 2")).count() == 2
    (archived_path,) = Path(store.path(REPLACED_MARKER)).glob("*/numbers")
    assert spark.read.parquet(str(archived_path)).count() == 5


def test_table_partitioned_by_month_reads_back_unchanged(spark, store):
    days_df = spark.range(70).selectExpr(
        "id", "date_add(DATE '2011-01-01', int(id)) AS day"
    )
    for df, n_months in ((days_df, 3), (days_df.limit(0), 0)):
        store.write("days", df, by_month_of="day")
        assert (
            sorted(store.read("days").collect()) == df.collect()
            and store.read("days").dtypes == df.dtypes
        )
        assert len(list(Path(store.path("days")).glob("*=*"))) == n_months
