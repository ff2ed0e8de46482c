from datetime import date

from tallyhouse.functions import times
from tests.support import assert_column_mapping, utc_timestamp


def test_parse_day_requires_valid_complete_iso_date(spark):
    invalid = [
        None,
        "",
        "2021-02-30",
        "2021-2-3",
        "2021",
        "2021-02-03T10:00",
        " 2021-02-03",
    ]
    cases = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid)
    assert_column_mapping(spark, times.parse_day, cases)


def test_parse_dotted_day_uses_day_first_format(spark):
    invalid = [None, "31.04.2021", "1.9.2021", "2021-09-26"]
    cases = {"26.09.2021": date(2021, 9, 26)} | dict.fromkeys(invalid)
    assert_column_mapping(spark, times.parse_dotted_day, cases)


def test_parse_instant_requires_time_zone(spark):
    valid = {
        "2025-12-29T00:30:05Z": utc_timestamp("2025-12-29T00:30:05"),
        "2025-12-29T00:30:05.25+01:00": utc_timestamp("2025-12-28T23:30:05.25"),
        "2025-12-29T00:30:05-0230": utc_timestamp("2025-12-29T03:00:05"),
        "2025-12-29T00:30+01": utc_timestamp("2025-12-28T23:30:00"),
    }
    invalid = [None, "now", "2025-12-29", "2025-12-29T00:30:05", "2025-13-01T00:00:00Z"]
    assert_column_mapping(spark, times.parse_instant, valid | dict.fromkeys(invalid))


def test_date_and_month_are_computed_in_utc(spark):
    days = {
        utc_timestamp("2024-03-01T00:00:00"): date(2024, 3, 1),
        utc_timestamp("2024-02-29T23:59:59.999999"): date(2024, 2, 29),
        utc_timestamp("1969-12-31T23:59:59.5"): date(1969, 12, 31),
    }
    assert_column_mapping(spark, times.utc_date, days | {None: None}, "timestamp")
    months = {timestamp: day.replace(day=1) for timestamp, day in days.items()}
    assert_column_mapping(spark, times.utc_month, months, "timestamp")
