"""Scalar column expressions for parsing raw flight lines and building pair keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance used when truncating a squared difference.  Means are
# stored as doubles, so a term whose exact value is the integer k can come out
# as k - 1e-13; truncating that would lose a whole unit.  Values this close to
# an integer are taken to be that integer.
SNAP_TOLERANCE = 1e-12

DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(c: Column | str) -> Column:
    """HHMM-style text to int; ``None`` when the trimmed text is not an integer."""
    return F.trim(_col(c)).try_cast("int")


def finite_or_zero(c: Column) -> Column:
    """Replace null, NaN and +/-Infinity by 0.0."""
    return F.when(c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")), F.lit(0.0)).otherwise(c)


def parse_number(c: Column | str) -> Column:
    """Decimal text to a double after trimming; ``None`` for any other text.

    A plain cast would also take type suffixes (``16d``), hexadecimal and named values.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def parse_delay(c: Column | str) -> Column:
    """Weather-delay text to minutes: a finite number after trimming, else 0.0.

    Empty text, ``NA``, ``NaN``, ``Infinity`` and any other text count as 0.
    """
    return finite_or_zero(parse_number(c))


def hour_bucket(time_int: Column) -> Column:
    """Scheduled HHMM integer to its hour, ``HHMM div 100``; 2400 gives 24.

    The cast truncates toward zero, as SQL ``div`` does; multiples of 100 are
    exact in double arithmetic.
    """
    return (time_int / F.lit(100)).cast("int")


def is_header_line(origin: Column | str, dest: Column | str) -> Column:
    """True for an embedded header line: origin is 'origin' or dest is 'dest', ignoring case."""
    o, d = _col(origin), _col(dest)
    return F.coalesce(F.lower(o) == "origin", F.lit(False)) | F.coalesce(F.lower(d) == "dest", F.lit(False))


def strip_line_breaks(c: Column | str) -> Column:
    """Remove every CR and LF character; blanks and case are kept."""
    return F.regexp_replace(_col(c), "[\\r\\n]", "")


def canonical_pair(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Smaller code first, in binary string order."""
    x, y = _col(x), _col(y)
    return F.least(x, y), F.greatest(x, y)


def truncated_units(term: Column, digits: int = 0) -> Column:
    """``floor(term * 10**digits)`` as a long, snapping values within tolerance of an integer.

    Used for the per-term truncation of the delay distance.  The result is an
    exact integer count of ``10**-digits`` units, so sums over it do not depend
    on row order.
    """
    scaled = term * F.lit(float(10**digits))
    snapped = F.round(scaled)
    near = F.abs(scaled - snapped) <= F.greatest(F.lit(1.0), F.abs(scaled)) * F.lit(SNAP_TOLERANCE)
    return F.when(near, snapped).otherwise(F.floor(scaled)).cast("long")


def mean_parts(total: Column, events: Column) -> Column:
    """What a mean was made of, for ``truncated_square``: its sum in hundredths (null if that is no whole number) and its events."""
    hundredths = F.round(total * 100)
    whole = (F.abs(total * 100 - hundredths) < 1e-6) & (F.abs(total) < 1e12)
    return F.struct(F.when(whole, hundredths).cast("long").alias("hundredths"), events.alias("events"))


def truncated_square(
    x: Column, y: Column | None = None, digits: int = 0, x_parts: Column | None = None, y_parts: Column | None = None
) -> Column:
    """``floor((x - y)**2 * 10**digits)`` as a long, for means ``x`` and ``y`` of at most a few thousand delays.

    The difference of two such means is a fraction, so its square is a whole
    number only if the difference is: that is decided on the difference, where
    a rounding error can't be taken for a real fraction.  Of the other squares,
    those closer to a whole number than doubles can tell are compared with it in
    whole-number arithmetic, from ``x_parts`` and ``y_parts``: structs of
    ``hundredths`` (the sum behind the mean, times 100) and ``events``.  Where
    they are null or not given, doubles decide.
    """
    other = F.lit(0.0) if y is None else y
    difference = x - other
    # Rounding errors of the means and of their difference stay below this.
    error = (F.abs(x) + F.abs(other)) * F.lit(2.0**-50)
    root = float(10 ** (digits // 2))
    steps = difference * F.lit(root)
    whole = F.round(steps)
    scaled = difference * difference * F.lit(float(10**digits))
    near = F.round(scaled)
    unsure = F.abs(scaled - near) <= F.lit(float(10**digits)) * error * (F.abs(difference) * 2 + error) + scaled * F.lit(2.0**-50)
    decided = F.floor(scaled)
    if x_parts is not None:
        big = "decimal(38,0)"
        a, n = x_parts["hundredths"].cast(big), x_parts["events"].cast(big)
        top, bottom = a, n
        if y_parts is not None:
            b, m = y_parts["hundredths"].cast(big), y_parts["events"].cast(big)
            top, bottom = F.try_subtract(F.try_multiply(a, m), F.try_multiply(b, n)), F.try_multiply(n, m)
        squares = F.try_multiply(F.try_multiply(top, top), F.lit(10**digits).cast(big))
        least = F.try_multiply(F.try_multiply(bottom, bottom), F.try_multiply(near.try_cast(big), F.lit(10_000).cast(big)))
        exact = F.when(squares >= least, near).when(squares < least, near - 1)
        decided = F.when(unsure, F.coalesce(exact, decided)).otherwise(decided)
    return (
        F.when(F.abs(steps - whole) <= error * F.lit(root), whole * whole * F.lit(float(10 ** (digits % 2)))).otherwise(decided).cast("long")
    )
