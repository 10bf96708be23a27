"""Parse dates from strings or from separate day, month and year parts."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchmill.functions.columns import is_true, eval_once
from watchmill.functions.text import strip

MONTH_NAMES = "January February March April May June July August September October November December".split()

# The Gregorian calendar repeats every 400 years.
_GREGORIAN_CYCLE_MONTHS = 4800
_GREGORIAN_CYCLE_DAYS = 146097
_GREGORIAN_CYCLE_START = date(2000, 1, 1)
_EPOCH = date(1970, 1, 1)


def _string_array_literal(items: list[str]) -> Column:
    return F.split(F.lit(" ".join(items)), " ")


def _month_number(text: Column, names: list[str]) -> Column:
    """Return the 1-based position of ``text`` in ``names``, ignoring case, or 0 if not found."""
    return F.array_position(
        _string_array_literal([name.lower() for name in names]), F.lower(text)
    ).cast("int")


def _month_number_from_abbr(text: Column) -> Column:
    return _month_number(text, [name[:3] for name in MONTH_NAMES])


def month_number(text: Column) -> Column:
    """Parse a month (1 to 12) from digits or a full or three-letter English name; null otherwise."""
    month = strip(text)
    numeric_month = F.when(month.rlike(r"^0*([1-9]|1[0-2])\z"), month.try_cast("int"))
    return F.nullifzero(
        F.greatest(
            numeric_month,
            _month_number_from_abbr(month),
            _month_number(month, MONTH_NAMES),
        )
    )


def month_name(number: Column, short: bool = False) -> Column:
    """Return the English name of month 1 to 12, or null if out of range."""
    name = F.get(_string_array_literal(MONTH_NAMES), number - 1)
    return F.substring(name, 1, 3) if short else name


def _month_start_epoch_day(month_offset: Column) -> Column:
    """Return the epoch day of the date ``month_offset`` months after ``_GREGORIAN_CYCLE_START``."""
    # Count whole cycles separately so that large offsets cannot overflow a date function.
    date_in_cycle = F.add_months(
        F.lit(_GREGORIAN_CYCLE_START),
        F.pmod(month_offset, _GREGORIAN_CYCLE_MONTHS).cast("int"),
    )
    return F.floor(
        month_offset / _GREGORIAN_CYCLE_MONTHS
    ) * _GREGORIAN_CYCLE_DAYS + F.unix_date(date_in_cycle)


def _date_from_epoch_day(epoch_day: Column) -> Column:
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.date_from_unix_date(F.when(in_range, epoch_day).cast("int"))


def lenient_date(day: Column, month: Column, year: Column) -> Column:
    """Build a date from numeric parts, rolling over out-of-range values: 31 February 2021 becomes 3 March.

    A null or zero day defaults to the 1st, and years 1 to 99 are offset by 1900. Returns null if the
    month is null, the year is null or zero, or the date falls outside the years 1 to 9999.
    """
    full_year = (
        F.when(year.between(1, 99), year + 1900).when(year != 0, year).cast("bigint")
    )
    month_start = eval_once(
        (full_year - _GREGORIAN_CYCLE_START.year) * 12 + month - 1,
        _month_start_epoch_day,
    )
    return eval_once(
        month_start + F.when(day != 0, day).otherwise(1) - 1, _date_from_epoch_day
    )


def date_from_parts(day: Column, month: Column, year: Column) -> Column:
    """Like ``lenient_date``, for a cleaned month string: digits or a three-letter name. Other text means January."""
    month_from_name = F.when(
        month.isNotNull(), F.greatest(_month_number_from_abbr(month), F.lit(1))
    )
    return lenient_date(
        day,
        F.when(month.rlike(r"^[0-9]+\z"), month.try_cast("int")).otherwise(
            month_from_name
        ),
        year,
    )


def date_from_complete_parts(day: Column, month: Column, year: Column) -> Column:
    """Like ``date_from_parts``, but return null if the day is null or zero."""
    return F.when(day != 0, date_from_parts(day, month, year))


def date_part_columns(prefix: str, struct: Column | None = None) -> list[Column]:
    """Return ``<prefix>_day``, ``<prefix>_month`` and ``<prefix>_year`` as columns, or as fields of ``struct``."""
    names = [f"{prefix}_{part}" for part in ("day", "month", "year")]
    return [F.col(name) if struct is None else struct[name] for name in names]


def period_dates(struct: Column | None = None) -> dict[str, Column]:
    """Build ``start_date`` and ``end_date`` from the date parts of the row, or of ``struct`` if given."""
    return {
        f"{bound}_date": date_from_parts(*date_part_columns(bound, struct))
        for bound in ("start", "end")
    }


def parse_date(text: Column) -> Column:
    """Parse a date formatted as 2025-03-01 or 01-Mar-2025, returning null if it is invalid."""

    def parse_stripped(date_text: Column) -> Column:
        is_iso = date_text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z")
        has_month_name = date_text.rlike(r"^\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z")
        return F.when(is_iso, F.try_to_date(date_text)).when(
            has_month_name, F.try_to_date(date_text, "dd-MMM-yyyy")
        )

    return eval_once(strip(text), parse_stripped)


def covers_date(as_of_date: date) -> Column:
    """Return whether ``as_of_date`` is between ``start_date`` and ``end_date``, inclusive. Null bounds are open-ended."""
    not_started = F.col("start_date") > F.lit(as_of_date)
    ended = F.col("end_date") < F.lit(as_of_date)
    return ~is_true(not_started | ended)
