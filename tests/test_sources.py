import gzip
from collections import Counter
from decimal import Decimal

import pytest

from curbstar import schemas
from curbstar.sources import queries
from curbstar.sources.fine_csv import get_latest_price_list
from curbstar.sources.text_files import read_lines, read_small_files
from curbstar.sources.ticket_csv import parse_files, parse_records
from tests.support import to_multiset, get_executed_plan, create_dataframe

READERS = [
    queries.read_ticket_csv,
    queries.ticket_csv_rejects,
    queries.normalize_headers,
    queries.infer_csv_column_types,
    queries.read_fine_csv,
]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("reader", READERS)
def test_reader_matches_sql_spec(spark, data, reader):
    data.assert_meets_spec(reader(spark, data.folder), "sources", reader.__name__)


def test_parse_records_maps_columns_by_header_and_reports_first_reject_reason(spark):
    # Synthetic malformed records.
    lines = [
        "Vehicle Year,Plate ID ,Remark,Summons Number",
        '2020," A,1",x,1',
        "x,,,y",
        "x,,,",
        ',"",,',
        "",
        "x",
    ]
    rows = [
        (line_no, "a.csv", line_no, line) for line_no, line in enumerate(lines, 1)
    ] + [(9, "b.csv", 2, "1")]
    parsed_df = parse_records(create_dataframe(spark, rows, schemas.TEXT_LINES))
    assert to_multiset(
        parsed_df.filter("reason IS NULL"),
        "summons_number",
        "plate_id",
        "vehicle_year",
        "plate_type",
    ) == Counter([(1, " A,1", 2020, None)])
    assert to_multiset(
        parsed_df.filter("reason IS NOT NULL"), "line_id", "reason", "bad_column"
    ) == Counter(
        [
            (3, "bad_number", "summons_number"),
            (4, "bad_number", "vehicle_year"),
            (5, "no_summons", None),
            (7, "field_count", None),
            (9, "no_header", None),
        ]
    )


def test_records_are_split_once_and_never_shuffled(spark, sample, configure):
    configure("spark.sql.debug.maxToStringFields", "200")
    plan = get_executed_plan(queries.read_ticket_csv(spark, sample.folder))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange hashpartitioning" not in plan


def test_lines_are_numbered_across_input_splits_and_line_endings(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 201)]
    for file_name, line_ending in {
        "lf.csv": "\n",
        "crlf.csv": "\r\n",
        "cr.csv": "\r",
    }.items():
        (tmp_path / file_name).write_bytes(line_ending.join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))

    rows = read_lines(spark, str(tmp_path)).collect()
    assert (
        len({row.line_id for row in rows})
        == len({(row.file_name, row.line_no) for row in rows})
        == 800
    )
    assert {(row.line_no, row.line) for row in rows} == set(enumerate(lines, 1))


def test_parse_files_materializes_once_and_preserves_reject_line_numbers(
    spark, configure, tmp_path, home
):
    configure("spark.sql.files.maxPartitionBytes", "700")
    # Synthetic input: every ninth line is empty and every tenth is malformed.
    lines = {
        n: "" if n % 9 == 0 else f"{n},PLATE{',extra' * (n % 10 == 0)}"
        for n in range(2, 301)
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "\n".join(["Summons Number,Plate ID", *lines.values()])
    )
    (tmp_path / "in" / "b.csv").write_bytes(
        b"Plate ID,Summons Number\rPLATE,1\rPlate ID,Summons Number"
    )

    valid_df, rejected_df = parse_files(str(tmp_path / "in"), home)
    expected_rejects = [
        (line_no, line) for line_no, line in lines.items() if "extra" in line
    ]
    assert to_multiset(rejected_df, "line_no", "line") == Counter(
        [*expected_rejects, (3, "Plate ID,Summons Number")]
    )
    summons_numbers = [
        1,
        *(line_no for line_no, line in lines.items() if line.endswith("PLATE")),
    ]
    assert to_multiset(valid_df, "summons_number", "plate_id") == Counter(
        (number, "PLATE") for number in summons_numbers
    )
    assert (
        sum(
            spark.read.parquet((home / name).path).count() > 100
            for name in home.list_names()
        )
        == 1
    )


def test_latest_price_list_is_read_from_files(spark, tmp_path):
    (tmp_path / "2022.csv").write_bytes(b"CODE ,FINE_AMOUNT\n1,10.00\n3,30.00\n")
    (tmp_path / "2023.csv").write_bytes(b"CODE ,FINE_AMOUNT\r1,11.00\r2,0.00\r01,12.5")
    prices_df = get_latest_price_list(read_small_files(spark, str(tmp_path)))
    assert dict(prices_df.collect()) == {1: Decimal("12.50"), 2: Decimal("0.00")}
