"""Column expressions: time arithmetic, rounding, the three-point trend fit and text layouts."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
HOUR_US = 3_600_000_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """end - start in microseconds (BIGINT); NULL if either side is NULL.

    The difference of two times without zone is an interval, which the session's zone doesn't touch;
    ``timestamp_diff`` would move times that daylight saving skips.
    """
    length = (col_of(end) - col_of(start)).cast("interval second")
    seconds = length.cast("long")
    # Whole seconds and their rest, made a million times as long, stay 64-bit numbers; one decimal number would be slow.
    rest = (length - seconds * F.lit(timedelta(seconds=1))) * F.lit(1_000_000)
    return seconds * F.lit(1_000_000) + rest.cast("interval second").cast("long")


def epoch_us(ts) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, without any time-zone shift."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_epoch_us(us) -> Column:
    """The TIMESTAMP_NTZ so many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col_of(us), F.lit(EPOCH).cast("timestamp_ntz"))


def clock_hour(ts) -> Column:
    """The start of the clock hour of a TIMESTAMP_NTZ, as stored."""
    return from_epoch_us((F.floor(epoch_us(ts) / F.lit(HOUR_US)) * F.lit(HOUR_US)).cast("long"))


def half_even_int(x) -> Column:
    """Round to the nearest integer, halves to the even one, as INT (0.5 -> 0, 1.5 -> 2, 2.5 -> 2)."""
    return F.bround(col_of(x), 0).cast("int")


def float32(x: float) -> float:
    """The double nearest to x after rounding x to a 32-bit float (0.9 -> 0.8999999761581421)."""
    return float(np.float32(x))


def widened(c) -> Column:
    return col_of(c).cast("long")


def trend_fit(p1, p2, p3) -> dict[str, Column]:
    """Least-squares line of index on value through (p1, 1), (p2, 2), (p3, 3).

    Points with a NULL value are skipped. With three points, D = (p1-p2)^2 + (p2-p3)^2 +
    (p1-p3)^2 and r2 = 3(p3-p1)^2 / (2D), slope = 3(p3-p1) / D, intercept = 2 - (p3-p1)(p1+p2+p3) / D,
    all NULL when D = 0 (a flat history fits no line). With two points of different value the line
    passes through both and r2 is 1; with fewer, or two equal values, everything is NULL.
    """
    a, b, c = (col_of(x).cast("double") for x in (p1, p2, p3))
    d = (a - b) * (a - b) + (b - c) * (b - c) + (a - c) * (a - c)
    full = a.isNotNull() & b.isNotNull() & c.isNotNull()

    def two_point(x, i, y, j):
        slope = F.try_divide(F.lit(float(j - i)), y - x)
        return slope, F.lit(float(i)) - slope * x

    # The two-point cases, by which value is missing.
    s12, i12 = two_point(a, 1, b, 2)
    s13, i13 = two_point(a, 1, c, 3)
    s23, i23 = two_point(b, 2, c, 3)
    only = {
        "12": a.isNotNull() & b.isNotNull() & c.isNull(),
        "13": a.isNotNull() & b.isNull() & c.isNotNull(),
        "23": a.isNull() & b.isNotNull() & c.isNotNull(),
    }
    slope = (
        F.when(full, F.try_divide(3.0 * (c - a), d))
        .when(only["12"], s12)
        .when(only["13"], s13)
        .when(only["23"], s23)
    )
    intercept = (
        F.when(full, F.lit(2.0) - F.try_divide((c - a) * (a + b + c), d))
        .when(only["12"], i12)
        .when(only["13"], i13)
        .when(only["23"], i23)
    )
    r2 = (
        F.when(full, F.try_divide(3.0 * (c - a) * (c - a), 2.0 * d))
        .when(only["12"] & (a != b), F.lit(1.0))
        .when(only["13"] & (a != c), F.lit(1.0))
        .when(only["23"] & (b != c), F.lit(1.0))
    )
    return {"slope": slope, "intercept": intercept, "r2": r2}


def trend_r2(p1, p2, p3) -> Column:
    """r2 of the three-point fit as the trend test reads it: NULL unless all three values exist."""
    a, b, c = (col_of(x).cast("double") for x in (p1, p2, p3))
    d = (a - b) * (a - b) + (b - c) * (b - c) + (a - c) * (a - c)
    return F.try_divide(3.0 * (c - a) * (c - a), 2.0 * d)


def computed_here(value) -> Column:
    """The same value, computed where the column is added and nowhere below.

    Spark moves a condition on a plain column below the joins before it and writes the column's whole expression
    into it, for every row there. It doesn't do so with the elements of a list. Allowed once per select.
    """
    return F.explode(F.array(col_of(value)))


def time_text(ts, fraction: bool = False) -> Column:
    """yyyy-MM-dd HH:mm:ss of a TIMESTAMP_NTZ, as stored, followed by the six-digit fraction of a second.

    A fraction of zero is left out unless ``fraction`` asks for it.
    """
    text = col_of(ts).cast("string")
    dot = F.instr(text, ".")
    return F.when(dot > 0, F.rpad(text, dot + 6, F.lit("0"))).otherwise(F.concat(text, F.lit(".000000" if fraction else "")))


def interval_words(us) -> Column:
    """A microsecond length as '0 years 0 mons D days H hours M mins S.SS secs'."""
    u = col_of(us)
    day = F.lit(86_400_000_000)
    days = F.floor(u / day)
    rest = u - days * day
    hours = F.floor(rest / F.lit(3_600_000_000))
    rest = rest - hours * F.lit(3_600_000_000)
    mins = F.floor(rest / F.lit(60_000_000))
    secs = (rest - mins * F.lit(60_000_000)).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.when(
        u.isNotNull(),
        F.format_string(
            "0 years 0 mons %d days %d hours %d mins %s secs",
            days, hours, mins, F.format_number(secs.cast("decimal(20,6)"), 2).cast("string"),
        ),
    )


def text_or_empty(c) -> Column:
    """A value as text, with NULL as the empty string (never the word 'null')."""
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def plain_number(x) -> Column:
    """A finite DOUBLE as a decimal without exponent, in the fewest digits that read back as the same value."""
    v = F.abs(col_of(x))
    # The first of the forms with 1 to 17 digits that reads back the same, such as 8.81e+01.
    forms = [F.format_string(f"%.{n}e", v) for n in range(17)]
    shortest = F.coalesce(*[F.when(f.try_cast("double") == v, f) for f in forms])

    def plain(form: Column) -> Column:
        digits = F.replace(F.substring_index(form, "e", 1), F.lit("."), F.lit(""))
        point = F.substring_index(form, "e", -1).cast("int") + 1
        return (
            F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
            .when(point >= F.length(digits), F.rpad(digits, point, F.lit("0")))
            .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substring(digits, point + 1, F.length(digits))))
        )

    # Going through an array makes Spark find the form once, not for each of its uses.
    text = F.get(F.transform(F.array(shortest), plain), F.lit(0))
    return F.when(col_of(x) < 0, F.concat(F.lit("-"), text)).otherwise(text)
