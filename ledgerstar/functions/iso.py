"""Strict text parsers for delivered fields, as staged DataFrame projections.

They accept exactly what the loader's rules accept and yield null for anything else;
nothing is trimmed or guessed.  All work stays inside whole-stage code generation: regular
expressions, string slicing and ``try_`` casts, no Python UDFs.  Each parser adds its
intermediate results as columns in successive projections, so a sub-result used several
times (the date inside a timestamp, say) is computed once per row instead of being inlined
into every expression that needs it.  Values in their usual form (``2024-05-06``,
``2024-05-06T07:08:09``, ``42``) are cast at once; only the others go through the full rules.

* Dates: ISO 8601 calendar dates ``YYYY-MM-DD`` or ``YYYYMMDD``, or week dates
  ``YYYY-Www[-D]`` / ``YYYYWww[D]``, with nothing around them.
* Timestamps: such a date, optionally followed by one separator character and a time
  ``hh``, ``hh:mm`` or ``hh:mm:ss`` (colons optional but consistent), seconds optionally
  with a ``.`` or ``,`` fraction (digits past six dropped), optionally a zone (``Z`` or
  ``±hh[:mm[:ss[.f]]]``).  A zone makes the value zoned, which the loader rejects.
* Integers: optional white space, optional sign, decimal digits with single underscores
  between them, optional white space.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that the integer syntax allows around a number (the Unicode white space
# characters, as a Java regular-expression class).
_WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The usual forms, which a cast reads by the same rules.
_USUAL_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_USUAL_TIMESTAMP = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_USUAL_INT = r"^[0-9]{1,18}\z"

_CAL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})\z"
_WEEK = r"^([0-9]{4}-W[0-9]{2}(-[0-9])?|[0-9]{4}W[0-9]{2}[0-9]?)\z"

# Date part of a timestamp (longest forms first), then everything after it.
_TS_DATE = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}-W[0-9]{2}-[0-9](?![0-9])|[0-9]{4}-W[0-9]{2}"
    r"|[0-9]{8}|[0-9]{4}W[0-9]{3}|[0-9]{4}W[0-9]{2}"
)
_TS_SPLIT = rf"(?s)^({_TS_DATE})(.*)\z"
# Separator, time and optional zone.  Groups: 1 hour, 2 colon-or-empty, 3 minute, 4 second,
# 5 fraction, 6 zone, 7 zone sign, 8 zone hour, 9 zone colon, 10 zone minute, 11 zone second.
_TS_REST = (
    r"(?s)^.([0-9]{2})(?:(:?)([0-9]{2})(?:\2([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(Z|([+-])([0-9]{2})(?:(:?)([0-9]{2})(?:\9([0-9]{2})(?:[.,][0-9]+)?)?)?)?\z"
)

_INT_SHAPE = rf"^{_WS}*[+-]?[0-9]+(_[0-9]+)*{_WS}*\z"


def _tmp() -> str:
    return f"_iso_{uuid.uuid4().hex[:8]}"


def _calendar_date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y >= 1, text.try_cast("date"))


def _split_usual(df: DataFrame, src: str, form: str) -> tuple[DataFrame, str, str]:
    """Add two text columns: ``src`` where it has the usual ``form``, and ``src`` elsewhere."""
    usual, other = f"{_tmp()}_usual", f"{_tmp()}_other"
    df = df.withColumn(usual, F.when(F.col(src).rlike(form), F.col(src)))
    return df.withColumn(other, F.when(F.col(usual).isNull(), F.col(src))), usual, other


def with_iso_date(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out``: the ISO 8601 date in text column ``src``, or null."""
    t = _tmp()
    df, usual, src = _split_usual(df, src, _USUAL_DATE)
    digits, kind, y, a, b = (f"{t}_{n}" for n in ("digits", "kind", "y", "a", "b"))
    df = df.withColumns(
        {
            kind: F.when(F.col(src).rlike(_CAL), F.lit("c")).when(F.col(src).rlike(_WEEK), F.lit("w")),
            digits: F.regexp_replace(F.col(src), "[-W]", ""),
        }
    )
    df = df.withColumns(
        {
            y: F.substring(F.col(digits), 1, 4).try_cast("int"),
            a: F.substring(F.col(digits), 5, 2).try_cast("int"),
            b: F.when(
                F.col(kind) == "c", F.substring(F.col(digits), 7, 2).try_cast("int")
            ).otherwise(F.coalesce(F.nullif(F.substring(F.col(digits), 7, 1), F.lit("")).try_cast("int"), F.lit(1))),
        }
    )
    jan4, weeks = f"{t}_jan4", f"{t}_weeks"
    df = df.withColumns(
        {
            jan4: F.when(F.col(kind) == "w", _calendar_date(F.col(y), F.lit(1), F.lit(4))),
            weeks: F.when(F.col(kind) == "w", F.weekofyear(_calendar_date(F.col(y), F.lit(12), F.lit(28)))),
        }
    )
    week_ok = (F.col(b) >= 1) & (F.col(b) <= 7) & (F.col(a) >= 1) & (F.col(a) <= F.col(weeks))
    week_day = F.date_add(F.date_sub(F.col(jan4), F.weekday(F.col(jan4))), (F.col(a) - 1) * 7 + (F.col(b) - 1))
    df = df.withColumn(
        out,
        F.when(F.col(usual).isNotNull(), F.col(usual).try_cast("date"))
        .when(F.col(kind) == "c", _calendar_date(F.col(y), F.col(a), F.col(b)))
        .when((F.col(kind) == "w") & week_ok, week_day),
    )
    return df.drop(usual, src, digits, kind, y, a, b, jan4, weeks)


def with_iso_timestamp(df: DataFrame, src: str, out: str, zoned: str) -> DataFrame:
    """Add ``out`` (timestamp_ntz or null when ``src`` does not parse) and ``zoned``
    (true when a valid zone is present; null when the text does not parse)."""
    t = _tmp()
    date_text, rest, day = f"{t}_dt", f"{t}_rest", f"{t}_day"
    df, usual, src = _split_usual(df, src, _USUAL_TIMESTAMP)
    df = df.withColumns(
        {
            date_text: F.when(F.col(src).rlike(_TS_SPLIT), F.regexp_extract(F.col(src), _TS_SPLIT, 1)),
            rest: F.regexp_extract(F.col(src), _TS_SPLIT, 2),
        }
    )
    df = with_iso_date(df, date_text, day)
    g = {n: f"{t}_g{n}" for n in (1, 3, 4, 5, 6, 8, 10, 11)}
    rest_ok = f"{t}_rok"
    df = df.withColumns(
        {
            rest_ok: (F.col(rest) == "") | F.col(rest).rlike(_TS_REST),
            **{g[n]: F.regexp_extract(F.col(rest), _TS_REST, n) for n in g},
        }
    )

    def num(n: int) -> Column:
        return F.coalesce(F.nullif(F.col(g[n]), F.lit("")).try_cast("int"), F.lit(0))

    hour, minute, second = num(1), num(3), num(4)
    fraction = F.rpad(F.substring(F.col(g[5]), 1, 6), 6, "0")
    seconds = F.format_string("%02d.%s", second, fraction).try_cast("decimal(8,6)")
    zone_seconds = num(8) * 3600 + num(10) * 60 + num(11)
    zone_ok = (F.col(g[6]) == "") | (F.col(g[6]) == "Z") | (zone_seconds < 86400)
    time_ok = (hour <= 23) & (minute <= 59) & (second <= 59)
    value = f"{t}_value"
    df = df.withColumn(
        value,
        F.when(F.col(usual).isNotNull(), F.col(usual).try_cast("timestamp_ntz")).when(
            F.col(day).isNotNull() & F.col(rest_ok) & zone_ok & time_ok,
            F.try_make_timestamp_ntz(F.year(F.col(day)), F.month(F.col(day)), F.dayofmonth(F.col(day)), hour, minute, seconds),
        ),
    )
    df = df.withColumns(
        {out: F.col(value), zoned: F.when(F.col(value).isNotNull(), F.col(usual).isNull() & (F.col(g[6]) != ""))}
    )
    return df.drop(usual, src, date_text, rest, day, rest_ok, value, *g.values())


def with_python_int(df: DataFrame, src: str, out: str, ok: str) -> DataFrame:
    """Add ``ok`` (the text is a decimal integer) and ``out`` (its value as bigint, or null
    when it is not an integer or its magnitude needs more than 18 digits, which every range
    check of the library rejects)."""
    t = _tmp()
    core, digits = f"{t}_core", f"{t}_digits"
    df, usual, src = _split_usual(df, src, _USUAL_INT)
    df = df.withColumns(
        {ok: F.col(usual).isNotNull() | F.coalesce(F.col(src).rlike(_INT_SHAPE), F.lit(False)), core: F.regexp_replace(F.col(src), rf"{_WS}|_", "")}
    )
    df = df.withColumn(digits, F.regexp_replace(F.regexp_replace(F.col(core), r"^[+-]", ""), r"^0+(?=[0-9])", ""))
    magnitude = F.when(F.length(F.col(digits)) <= 18, F.col(digits).try_cast("bigint"))
    value = F.when(F.startswith(F.col(core), F.lit("-")), -magnitude).otherwise(magnitude)
    df = df.withColumn(out, F.when(F.col(usual).isNotNull(), F.col(usual).try_cast("bigint")).when(F.col(ok), value))
    return df.drop(usual, src, core, digits)
