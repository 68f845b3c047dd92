"""Hourly page-view dump lines: ``language title views bytes`` separated by single spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def fields(line: Column) -> Column:
    """The fields of a line split on single spaces (empty fields kept)."""
    return F.split(line, " ")


def hour_of_file(file_name: Column) -> Column:
    """The hour 'YYYYMMDD-HH', characters 12 to 22 of the dump file's base name."""
    return F.substring(file_name, 12, 11)


def hour_start(hour: Column) -> Column:
    """An hour string 'YYYYMMDD-HH' as the time at which it begins; null if there is no such hour."""
    part = lambda start, size: F.substring(hour, start, size).try_cast("int")
    begins = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), F.lit(0), F.lit(0))
    return F.when(hour.rlike(r"^[0-9]{8}-[0-9]{2}\z"), begins)


def hour_text(start: Column) -> Column:
    """The hour string of a time."""
    return F.regexp_replace(F.substring(start.cast("string"), 1, 13), "^(.*)-(.*)-(.*) ", "$1$2$3-")


def day_of_hour(hour: Column) -> Column:
    """The calendar day of an hour string 'YYYYMMDD-HH'."""
    return F.try_to_date(F.substring(hour, 1, 8), "yyyyMMdd")


def is_ordinary_english(language: Column, title: Column) -> Column:
    """The page filter: language exactly 'en', not the main page, not a special page.
    Case-sensitive on purpose: 'EN', 'Main_page' and 'special:search' pass."""
    return (language == "en") & (title != "Main_Page") & ~title.startswith("Special:")
