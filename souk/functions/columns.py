"""Column expressions shared by the warehouse jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: ColumnOrName) -> Column:
    """Text to a zone-free timestamp; unparsable text fails the job."""
    return _col(c).cast("timestamp_ntz")


def strict_int(c: ColumnOrName) -> Column:
    """Text to an integer; surrounding spaces are allowed, '1.5' or '' fail."""
    return _col(c).cast("int")


def strict_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Text to a decimal, rounding half away from zero; overflow fails."""
    return _col(c).cast(f"decimal({precision},{scale})")


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    A 26-hour gap across two midnights is 1 day (not 2, as counting calendar
    days would give) and the reverse gap is -1.  NULL if either side is NULL.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("int")


def clean_zip(c: ColumnOrName) -> Column:
    """Zip text with leading and trailing spaces removed, nothing else."""
    return F.trim(_col(c))


def clean_city(c: ColumnOrName) -> Column:
    """City with outer spaces removed, then upper-cased by Unicode rules."""
    return F.upper(F.trim(_col(c)))


def clean_state(c: ColumnOrName) -> Column:
    """State cut to two characters first, then trimmed and upper-cased.

    Cutting first is deliberate: ' sp' gives 'S' and 'rjx' gives 'RJ'.
    """
    return F.upper(F.trim(F.substring(_col(c), 1, 2)))


def map_address(city: ColumnOrName, state: ColumnOrName, zip_: ColumnOrName) -> Column:
    """'CITY, ST, ZIP' for map tools; NULL when any part is NULL."""
    return F.concat(_col(city), F.lit(", "), _col(state), F.lit(", "), _col(zip_))


def month_key(ts: ColumnOrName) -> Column:
    """Calendar month of a timestamp as 'YYYY-MM'."""
    return F.date_format(_col(ts), "yyyy-MM")


def padded_name(d: ColumnOrName, pattern: str) -> Column:
    """English month or weekday name padded with spaces to 9 characters."""
    return F.rpad(F.date_format(_col(d), pattern), 9, " ")


def _as_integer(c: Column, scale: int) -> Column:
    """An exact integer (decimal(38,0)) equal to ``c * 10**scale``."""
    if scale == 0:
        return c.cast("decimal(38,0)")
    return (c * F.lit(10**scale)).cast("decimal(38,0)")


def round_div(
    num: ColumnOrName,
    den: ColumnOrName,
    places: int,
    *,
    result_type: str,
    input_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    The quotient is rounded from its exact value with integer arithmetic:
    decimal division in Spark keeps only six fractional digits, which can
    round a value such as 12.344999 up before it is rounded to cents.
    ``input_scale`` is the largest number of decimals either operand carries.
    NULL when ``den`` is 0 or either side is NULL.
    """
    n = _as_integer(_col(num), input_scale)
    d = _as_integer(_col(den), input_scale)
    scaled = F.abs(n) * F.lit(2 * factor * 10**places) + F.abs(d)
    q = F.call_function("div", scaled, F.abs(d) * F.lit(2))
    signed = q * F.signum(n).cast("long") * F.signum(d).cast("long")
    value = signed.cast("decimal(38,0)") / F.lit(10**places)
    return F.when(d != 0, value.cast(result_type))


def percent(num: ColumnOrName, den: ColumnOrName, *, input_scale: int = 0,
            result_type: str = "decimal(5,2)") -> Column:
    """100 * num / den rounded half away from zero to 2 places; NULL for den 0."""
    return round_div(num, den, 2, result_type=result_type, input_scale=input_scale, factor=100)


def haversine_km(lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (degrees in)."""
    p1, p2 = F.radians(_col(lat1).cast("double")), F.radians(_col(lat2).cast("double"))
    dlat = p2 - p1
    dlng = F.radians(_col(lng2).cast("double")) - F.radians(_col(lng1).cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    root = F.sqrt(a)
    # least() skips NULLs; a comparison keeps a missing coordinate NULL.
    return F.lit(2 * 6371.0) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def run_instant(run_ts: str | Column) -> Column:
    """The load time as an instant (session zone), for silver load columns.

    A column (such as a streaming batch's time) is used as it is.
    """
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.to_timestamp(F.lit(run_ts))


def run_local(run_ts: str) -> Column:
    """The load time as a zone-free timestamp, for bronze load columns."""
    return F.lit(run_ts).cast("timestamp_ntz")
