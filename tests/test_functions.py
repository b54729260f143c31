import csv
import io
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, hour, lit

from curbstar.functions.text import clean_header, csv_fields, parse_strict_integer, tidy
from curbstar.functions.times import (
    calendar_attributes,
    apply_am_pm,
    in_24_hour_form,
    parse_event_time,
)
from curbstar.schemas import INT
from tests.support import create_dataframe

# The malformed dates and times are synthetic test data.
EVENT_TIMES = {
    ("07/04/2022", "0143A"): datetime(2022, 7, 4, 1, 43),
    ("07/04/2022", "0400P"): datetime(2022, 7, 4, 4, 0),
    ("02/29/2024", "2359"): datetime(2024, 2, 29, 23, 59),
    ("03/12/2023", "0230A"): datetime(2023, 3, 12, 2, 30),
    **{
        ("07/04/2022", time): None
        for time in ["1260P", "2400A", "43A", " 143A", "", None]
    },
    **{
        (date, "0143A"): None
        for date in ["02/29/2023", "7/4/2022", "07/04/2022\n", "01/01/0000", None]
    },
}


def apply_to_strings(spark, column_fn, texts):
    """Apply a column function to each string and return a mapping of input to result."""
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_event_time_is_strict_and_never_raises(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = create_dataframe(spark, EVENT_TIMES, "date string, time string")
    parsed_rows = df.withColumn("parsed", parse_event_time(df.date, df.time)).collect()
    assert {(row.date, row.time): row.parsed for row in parsed_rows} == EVENT_TIMES


def test_apply_am_pm_adjusts_hour(spark):
    expected = {
        "0400P": 16,
        "0400p": 16,
        "1215A": 0,
        "1215P": 12,
        "1745P": 17,
        "0015A": 0,
        "0400": 4,
        "0400X": 4,
    }

    def parse_hour(time):
        return hour(apply_am_pm(parse_event_time(lit("03/12/2023"), time), time))

    assert apply_to_strings(spark, parse_hour, expected) == expected


def test_24_hour_form_changes_only_the_hour_of_valid_times(spark):
    unchanged = ["1600P", "0015A", "1215P", "0400", "1260P", "43A", "", None]
    expected = {
        "0400P": "1600P",
        "0400pm": "1600pm",
        "1215A": "0015A",
        **{time: time for time in unchanged},
    }
    assert apply_to_strings(spark, in_24_hour_form, expected) == expected


def test_calendar_attributes_handle_date_skipped_by_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    times_df = create_dataframe(
        spark,
        [(datetime(2011, 12, 30, 5, 0),), (datetime(2023, 1, 1, 0, 0),)],
        "at timestamp_ntz",
    )
    calendar_rows = times_df.withColumns(calendar_attributes("at")).drop("at").collect()
    assert list(map(tuple, calendar_rows)) == [
        ("Friday", 52, 5, 30, 4, 12, 2011),
        ("Sunday", 52, 0, 1, 1, 1, 2023),
    ]


def test_csv_fields_round_trips_csv_writer_output(spark):
    rng, expected = random.Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(fields)
        expected[buffer.getvalue()] = fields
    assert apply_to_strings(spark, csv_fields, expected) == expected


def test_csv_fields_does_not_truncate_malformed_or_large_fields(spark):
    # Synthetic lines with malformed quoting.
    expected = {
        'a,"cut, short': ["a", "cut, short"],
        'a,"': ["a", ""],
        '"ends in ""': ['ends in "'],
        '"closed"early,b': ['"closed"early', "b"],
        '"' + 'x"",' * 50_000 + '",b': ['x",' * 50_000, "b"],
    }
    assert apply_to_strings(spark, csv_fields, expected) == expected


def test_clean_header(spark):
    expected = {
        "Unregistered Vehicle? ": "unregistered_vehicle",
        "Days Parking In Effect    ": "days_parking_in_effect",
        "﻿SUMMONS \t NUMBER ": "summons_number",
        "CODE ": "code",
        "plate_id": "plate_id",
        "É ? x": "É_x",
        "": "",
    }
    assert apply_to_strings(spark, clean_header, expected) == expected


def test_parse_strict_integer(spark):
    valid_cases = {"+7": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    expected = valid_cases | dict.fromkeys(
        ["2147483648", " 7", "7\n", "2.0", "1e3", "-", ""]
    )
    assert (
        apply_to_strings(spark, lambda text: parse_strict_integer(text, INT), expected)
        == expected
    )


def test_tidy_normalizes_whitespace_and_case(spark):
    expected = {"  émile   rd ": "ÉMILE RD", "  ": None, None: None}
    assert apply_to_strings(spark, tidy, expected) == expected
