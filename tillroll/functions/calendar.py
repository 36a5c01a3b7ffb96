"""Calendar columns from the purchase timestamp text.

The text names an instant when it is ISO-8601 with a 'T' or a space between date
and time, an optional fraction of up to six digits, and 'Z', an offset or nothing
(nothing means UTC). Every function here is independent of the session time zone:
instants are built with an explicit zone, and wall clocks are derived from epoch
microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Europe/Madrid"

ISO_INSTANT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):"
    r"([0-9]{2}(?:\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# Full English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Full English weekday names in dayofweek order (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_instant(text: Column) -> Column:
    """The instant the text names, as a TIMESTAMP; null for any other text."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    zone = F.when(part(7).isin("", "Z"), F.lit("UTC")).otherwise(part(7))
    instant = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("decimal(8,6)"),
        zone,
    )
    return F.when(text.rlike(ISO_INSTANT), instant)


def utc_micros(instant: Column) -> Column:
    return F.unix_micros(instant)


def wall_micros(instant: Column, zone: str) -> Column:
    """Microseconds of the wall clock in `zone` at the instant, counted as if UTC."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def wall_date(instant: Column, zone: str = "UTC") -> Column:
    """Calendar date of the instant on the wall clock of `zone`."""
    micros = utc_micros(instant) if zone == "UTC" else wall_micros(instant, zone)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def wall_hour(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    micros = utc_micros(instant) if zone == "UTC" else wall_micros(instant, zone)
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def month_name(date: Column) -> Column:
    # get() rather than element_at(): on a literal array element_at() answers a null
    # index with the last element instead of null.
    return F.get(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(date) - 1)


def weekday_name(date: Column) -> Column:
    return F.get(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]), F.dayofweek(date) - 1)


def calendar_columns(instant: Column, date_zone: str = "UTC", zone: str = LOCAL_ZONE) -> dict:
    """year, month, day of the date in `date_zone`; hour and names in `zone`."""
    date = wall_date(instant, date_zone)
    local = wall_date(instant, zone)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_string": month_name(local),
        "day": F.dayofmonth(date),
        "hour": wall_hour(instant, zone),
        "day_of_week": weekday_name(local),
    }


def day_date(year: Column, month: Column, day: Column) -> Column:
    """The date named by the parts; null when a part is null or the parts name no date."""
    text = F.concat_ws(
        "-",
        F.lpad(year.cast("string"), 4, "0"),
        F.lpad(month.cast("string"), 2, "0"),
        F.lpad(day.cast("string"), 2, "0"),
    )
    valid = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(valid, F.try_to_date(text, "yyyy-MM-dd"))


def day_key(year: Column, month: Column, day: Column) -> Column:
    """Zero-padded YYYY-MM-DD document key of a day; null when the parts name no date."""
    return day_date(year, month, day).cast("string")


def month_key(year: Column, month: Column) -> Column:
    """Zero-padded YYYY-MM key of a month."""
    return F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))
