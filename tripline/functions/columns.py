"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.feeds import FILE_NAME_IN_PATH

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_WHOLE_NUMBER_TEXT = r"^\s*[+-]?\d+(\.0*)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, strict: bool = True) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into ``timestamp_ntz``.

    No time zone is involved, so a daylight-saving change shifts nothing.
    NULL stays NULL.  Text of any other shape is an error when ``strict``
    (the job fails and writes nothing) and NULL otherwise.  The result does
    not depend on the session's ANSI setting.
    """
    text = _col(c)
    parsed = F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("timestamp text does not parse: "), text)).cast(
            "timestamp_ntz"
        ),
    ).otherwise(parsed)


def to_day(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def truncate_to_day(c: Column | str) -> Column:
    """Midnight that starts the timestamp's day, still ``timestamp_ntz``."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole seconds of wall-clock time; negative kept, NULL if either is NULL.

    Each time is first floored to its whole second, then the two are subtracted.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def whole_hours(seconds: Column | str) -> Column:
    """Seconds divided by 3600, truncated toward zero (240764 s is 66 h, -3599 s is 0 h, -3600 s is -1 h)."""
    return (_col(seconds) / F.lit(3600)).cast("long")


def date_bound(text: str) -> Column:
    """A date written ``20190115``, ``2019-01-15`` or ``2019-01-15 10:00:00`` as a ``timestamp_ntz`` literal.

    A bare date means that day's midnight.
    """
    value = text.strip()
    if re.fullmatch(r"\d{8}", value):
        value = f"{value[:4]}-{value[4:6]}-{value[6:]} 00:00:00"
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        value = f"{value} 00:00:00"
    elif not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", value):
        raise ValueError(f"not a date or time: {text!r}")
    return F.lit(value).cast("timestamp_ntz")


# Floats from ten million on are written this way.
_LARGE_FLOAT_TEXT = r"^-?\d\.\d+E\d+$"


def to_nullable_int(c: Column | str, strict: bool = False) -> Column:
    """Whole-number text (``123`` or ``123.0``) or a float to ``bigint``; NULL and NaN give NULL.

    Text that is not a whole number gives NULL, or fails the job when ``strict``.
    Going through a decimal keeps ``264.0`` exact, where a direct integer cast
    of that text would fail or silently give NULL.
    """
    value = _col(c)
    as_text = value.cast("string")
    number = F.when(as_text.rlike(_WHOLE_NUMBER_TEXT) | as_text.rlike(_LARGE_FLOAT_TEXT), F.trim(as_text).try_cast("decimal(38,9)"))
    whole = F.when(number == F.floor(number), number.cast("long"))
    if not strict:
        return whole
    return F.when(value.isNull(), F.lit(None).cast("long")).when(
        whole.isNull(),
        F.raise_error(F.concat(F.lit("not a whole number: "), as_text)).cast("long"),
    ).otherwise(whole)


def zone_label(borough: Column | str, zone: Column | str) -> Column:
    """``Borough/Zone`` with NULL parts skipped: ``Unknown/`` when Zone is NULL, ``/Zone`` when Borough is."""
    return F.concat_ws("", _col(borough), F.lit("/"), _col(zone))


def normalise_base(c: Column | str) -> Column:
    """Base licence with surrounding blanks removed and letters upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or a floating-point NaN."""
    value = _col(c)
    return value.isNull() | F.isnan(value)


_TRIPDATA = "_tripdata_"


def _after_tripdata(source_file: Column | str) -> Column:
    # ``YYYY-MM.ext`` after the marker; plain string search, no regular expression per row.
    return F.substring_index(_col(source_file), _TRIPDATA, -1)


def _named(source_file: Column | str) -> Column:
    return F.locate(_TRIPDATA, _col(source_file)) > 0


def file_feed(source_file: Column | str) -> Column:
    """Feed name from a monthly file name (the part before ``_tripdata``); NULL for other names."""
    return F.when(_named(source_file), F.substring_index(_col(source_file), _TRIPDATA, 1))


def file_year(source_file: Column | str) -> Column:
    """Year named by a monthly file name, as ``int``; NULL for other names."""
    return F.when(_named(source_file), F.substring(_after_tripdata(source_file), 1, 4).try_cast("int"))


def file_month(source_file: Column | str) -> Column:
    """Month named by a monthly file name, as ``int``; NULL for other names."""
    return F.when(_named(source_file), F.substring(_after_tripdata(source_file), 6, 2).try_cast("int"))


def file_month_start(source_file: Column | str) -> Column:
    """First midnight of the month named by the file, as ``timestamp_ntz``."""
    return F.make_date(file_year(source_file), file_month(source_file), F.lit(1)).cast(
        "timestamp_ntz"
    )


def file_month_end(source_file: Column | str) -> Column:
    """First midnight of the month after the one named by the file (exclusive bound)."""
    start = F.make_date(file_year(source_file), file_month(source_file), F.lit(1))
    return F.add_months(start, 1).cast("timestamp_ntz")


def file_name_from_path(path: Column | str) -> Column:
    """The monthly file name inside a file path, such as ``green_tripdata_2019-04.csv.gz``."""
    return F.regexp_extract(_col(path), FILE_NAME_IN_PATH, 1)
