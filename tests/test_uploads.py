"""Uploaded files and their lines are accepted or quarantined. All files are synthetic, with intentional errors."""

from datetime import date

import pytest

from rankcast.ingest.uploads import audit_files, get_latest_rows, get_valid_lines
from rankcast.plans.uploads import validate_uploads
from rankcast.sources.schemas import DRIVER_STANDINGS, RACES, UPLOADS
from rankcast.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal

CALENDAR_LINES = [
    '\N{BYTE ORDER MARK}"date",note,raceId,year,round,circuitId,year',
    '2020-02-29,"a, ""b""",5000000000,"2020",-1,\\N,x',
    "",
    f',"{"long, " * 20_000}",7,,007,"",',
    "2021-02-29,,8,2021,1,1,",
    "2021-2-3,,8,2021,1,1,",
    ",,\\N,2021,1,1,",
    ",,8,2147483648,1,1,",
    ",,8, 2021,1,1,",
    ",,8,2021,\N{ARABIC-INDIC DIGIT ONE},1,",
    ",,8,2021,1,1",
    ',"open,8,2021,1,1,',
]
UPLOADED_FILES = [
    (1, "races", "\r\n".join(CALENDAR_LINES)),
    (
        2,
        "races",
        "raceId,year,round,date,circuitId\n7,2019,1,,1\n7,2018,,,2\n7,bad,1,,3\n",
    ),
    (
        3,
        "driver_standings",
        "position,points,driverId,raceId\n1,12.5,1,1\n1,1e3,2,1\n1,.5,3,1\n1.0,5,4,1",
    ),
    (4, "results", "raceid,driverId,constructorId,positionOrder,statusId\n1,1,1,1,1"),
    (5, "results", ""),
    (6, "results", None),
    (7, "Races", "raceId,year,round,date,circuitId"),
    (8, "races", "raceId,year,round,date,circuitId\n"),
]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("uploads"))


@pytest.fixture(scope="module")
def parsed(spark, output):
    return validate_uploads(
        create_small_dataframe(spark, UPLOADED_FILES, UPLOADS.ddl), output
    )


def test_valid_lines_are_cast_to_schema_regardless_of_layout(parsed):
    assert_rows_equal(
        get_valid_lines(parsed, RACES).filter("upload_id = 1"),
        [
            (1, 2, 5000000000, 2020, -1, date(2020, 2, 29), None),
            (1, 4, 7, None, 7, None, None),
        ],
    )
    assert_rows_equal(
        get_valid_lines(parsed, DRIVER_STANDINGS), [(3, 2, 1, 1, 12.5, 1)]
    )


def test_latest_valid_line_per_key_replaces_entire_row(parsed):
    assert_rows_equal(
        get_latest_rows(parsed, RACES).filter("race_id = 7"), [(7, 2018, None, None, 2)]
    )


def test_invalid_lines_are_quarantined_with_reason_and_text(spark, parsed, output):
    reasons = {
        5: "malformed_value: date",
        6: "malformed_value: date",
        7: "missing_id: raceId",
        8: "malformed_value: year",
        9: "malformed_value: year",
        10: "malformed_value: round",
        11: "field_count",
        12: "broken_quoting",
    }
    quarantine = spark.read.parquet(f"{output}/quarantine")
    assert_rows_equal(
        quarantine.filter("upload_id = 1").select("line_no", "reason", "line"),
        [
            (line_no, reason, CALENDAR_LINES[line_no - 1])
            for line_no, reason in reasons.items()
        ],
    )
    assert_rows_equal(
        quarantine.filter("line_no = 1").select("upload_id", "reason"),
        [
            (4, "missing_columns: grid,raceId"),
            (5, "empty"),
            (6, "empty"),
            (7, "unknown_kind"),
        ],
    )


def test_audit_reports_status_of_every_file(parsed):
    assert_rows_equal(
        audit_files(parsed).drop("file_kind"),
        [
            (1, "accepted", None, 2, 8),
            (2, "accepted", None, 2, 1),
            (3, "accepted", None, 1, 3),
            (4, "missing_columns", "grid,raceId", 0, 0),
            (5, "empty", None, 0, 0),
            (6, "empty", None, 0, 0),
            (7, "unknown_kind", None, 0, 0),
            (8, "accepted", None, 0, 0),
        ],
    )
