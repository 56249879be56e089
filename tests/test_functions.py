import math
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cartlake.functions.calendar import (
    calendar_attributes,
    date_key,
    days_between,
    hours_between,
    weekday_from_sunday,
)
from cartlake.functions.casts import as_day, as_number, as_stamp, as_time, as_whole
from cartlake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cartlake.functions.literals import text_literal, time_literal
from cartlake.session import create_local_dataframe
from tests.support import values

# The malformed values below are synthetic and deliberately close to valid input.
CONVERSION_CASES = {
    as_number: {
        "59.90": 59.9,
        "  -.5 ": -0.5,
        "+3.": 3.0,
        "1E3": 1000.0,
        **dict.fromkeys(
            ["12,50", "~8", "1d", "0x1p3", "NaN", "Infinity", "1e999", "\t1", "1\n"]
        ),
    },
    as_whole: {
        " 3.0 ": 3,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "2147483647.4": 2147483647,
        "-2147483648": -2147483648,
        **dict.fromkeys(["2147483647.5", "1e999", "1e30", "three", "٣", "."]),
    },
    as_time: {
        "2018-03-17 14:05:09": datetime(2018, 3, 17, 14, 5, 9),
        " 2018-03-17T14:05:09.25 ": datetime(2018, 3, 17, 14, 5, 9, 250000),
        "2018-03-17T23:00:00-03:00": datetime(2018, 3, 17, 23),
        "2018-03-17T23:00:00+0530": datetime(2018, 3, 17, 23),
        "2018-03-17T23:00:00Z": datetime(2018, 3, 17, 23),
        "2016-02-29": datetime(2016, 2, 29),
        **dict.fromkeys(
            ["2018-02-29", "2018-03-17 24:00:00", "2018-03-17 14:05", "2018-3-7"]
        ),
        **dict.fromkeys(["2018", "17/03/2018 14:05", "0000-01-01", "now"]),
    },
    as_stamp: {
        "2018-07-01T03:11:30.638323+00:00": datetime(2018, 7, 1, 3, 11, 30, 638323),
        "2018-07-01T03:11:30Z": datetime(2018, 7, 1, 3, 11, 30),
    },
    as_day: {
        "2018-06-30": date(2018, 6, 30),
        **dict.fromkeys(["2018-06-31", "2018-06-30 ", "2018-6-30", "_reference"]),
    },
}


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def session(spark, request):
    """Return a session parametrized over time zones with and without daylight saving time."""
    tz_session = spark.newSession()
    tz_session.conf.set("spark.sql.session.timeZone", request.param)
    return tz_session


@pytest.mark.parametrize(
    "convert", CONVERSION_CASES, ids=lambda convert: convert.__name__
)
def test_casts_return_parsed_value_or_null(session, convert):
    expected = {**CONVERSION_CASES[convert], "": None, None: None}
    df = create_local_dataframe(session, [(text,) for text in expected], "text STRING")
    assert dict(df.selectExpr("text", convert("text")).collect()) == expected


def plain_number(text: str) -> float | None:
    if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def plain_whole(text: str) -> int | None:
    if (number := plain_number(text)) is None:
        return None
    rounded = int(Decimal(number).to_integral_value(ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


def plain_time(text: str) -> datetime | None:
    time_pattern = r"[ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7])(:?[0-5]\d)?)?"
    if not re.fullmatch(rf" *\d{{4}}-\d\d-\d\d({time_pattern})? *", text):
        return None
    try:
        return datetime.fromisoformat(text.strip()).replace(tzinfo=None)
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("convert", "plain", "seeds"),
    [
        (as_number, plain_number, ["59.90", "-1e308", "7"]),
        (as_whole, plain_whole, ["3", "2.5", "2147483647"]),
        (
            as_time,
            plain_time,
            ["2018-01-10 10:01:00", "2018-1-1 1:11:1+1:00", "0001-01-01"],
        ),
    ],
)
def test_casts_match_python_reference_on_fuzzed_input(spark, convert, plain, seeds):
    rng, texts = random.Random(0), set()
    for _ in range(20_000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            char = rng.choice([*"019 +-.:TZe\t", ""])
            text = text[:index] + char + text[index + rng.randint(0, 1) :]
        texts.add(text)
    df = create_local_dataframe(spark, [(text,) for text in texts], "text STRING")
    converted = df.selectExpr("text", convert("text")).collect()
    assert [(text, value) for text, value in converted if value != plain(text)] == []


def test_calendar_attributes_match_standard_library(session):
    days = [date(2015, 12, 20) + timedelta(days=n) for n in range(400)]
    dates_df = create_local_dataframe(session, [(day,) for day in days], "d DATE")
    calendar_df = dates_df.selectExpr(date_key("d"), "d").withColumns(
        calendar_attributes("d")
    )
    assert values(calendar_df.withColumn("weekday", weekday_from_sunday("d"))) == [
        (
            *(
                int(f"{d:%Y%m%d}"),
                d,
                d.year,
                (d.month + 2) // 3,
                d.month,
                d.isocalendar().week,
            ),
            *(d.day, f"{d:%A}", f"{d:%B}", int(d.weekday() >= 5), d.isoweekday() % 7),
        )
        for d in days
    ]


def test_durations_ignore_daylight_saving(session):
    start, end = map(time_literal, (datetime(2017, 10, 14), datetime(2017, 10, 16, 12)))
    row = session.sql(
        f"SELECT {hours_between(start, end)}, {days_between(end, start)}"
    ).first()
    assert tuple(row) == (60, -2.5)


def test_distance_handles_identical_points_antipodes_and_null_coordinates(spark):
    routes = [(5, 5, 5, 5), (0, 0, 90, 0), (-23.5, -46.6, 23.5, 133.4), (None, 0, 0, 0)]
    df = create_local_dataframe(spark, routes, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    distances = values(df.select(great_circle_km("a", "b", "c", "d").alias("km")), "km")
    half_circumference = math.pi * EARTH_RADIUS_KM
    assert distances == pytest.approx(
        [None, 0, half_circumference / 2, half_circumference]
    )


def test_sql_literals_round_trip(spark):
    text = "it's a \\ and a \\'"
    timestamp = datetime(2018, 3, 25, 2, 30, 0, 1)
    row = spark.sql(f"SELECT {text_literal(text)}, {time_literal(timestamp)}").first()
    assert tuple(row) == (text, timestamp)
