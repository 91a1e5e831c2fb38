"""Date-window extraction.

A run covers ``[D - N days, D)``: the base date D is a UTC midnight supplied
by the caller (default: today in UTC) and N is the window length.  Extracts
are plain filters, so they reach the Parquet scan as pushed predicates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str


def utc_instant(value: DateLike) -> dt.datetime:
    """A UTC-aware datetime from a date, a datetime or ISO text; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def utc_midnight(value: DateLike) -> dt.datetime:
    t = utc_instant(value)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def today_utc() -> dt.datetime:
    return utc_midnight(dt.datetime.now(dt.timezone.utc))


def window_bounds(base: DateLike | None = None, days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """(D - N days, D) as UTC midnights; the base defaults to today in UTC."""
    hi = utc_midnight(base) if base is not None else today_utc()
    return hi - dt.timedelta(days=days), hi


def ts_lit(value: DateLike) -> Column:
    """A TIMESTAMP literal for a UTC instant."""
    return F.lit(utc_instant(value)).cast("timestamp")


def in_window(column: str, lo: DateLike, hi: DateLike) -> Column:
    """lo <= column < hi."""
    return (F.col(column) >= ts_lit(lo)) & (F.col(column) < ts_lit(hi))


def date_window_extract(rows: DataFrame, base: DateLike | None = None, days: int = 1,
                        ts_column: str = "ts") -> DataFrame:
    """Every row with D - N days <= ts < D, all columns, repeats and nulls kept."""
    lo, hi = window_bounds(base, days)
    return rows.where(in_window(ts_column, lo, hi))


def as_of_window_extract(rows: DataFrame, lo: DateLike, hi: DateLike, as_of: DateLike | None = None,
                         ts_column: str = "ts", loaded_column: str = "loaded_at") -> DataFrame:
    """The window as it looked at load time T (default hi + 6 h): late-loaded rows are left out.

    Reruns and replays that pass the first run's T see exactly the first run's rows.
    """
    t = utc_instant(as_of) if as_of is not None else utc_instant(hi) + dt.timedelta(hours=6)
    return rows.where(in_window(ts_column, lo, hi) & (F.col(loaded_column) <= ts_lit(t)))


def java_date_pattern(fmt: str) -> str:
    """Accept a strftime pattern (%Y%m%d) or a Java one (yyyyMMdd)."""
    if "%" not in fmt:
        return fmt
    table = {"%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm", "%S": "ss"}
    for k, v in table.items():
        fmt = fmt.replace(k, v)
    return fmt


def formatted_bounds(base: DateLike, days: int = 1, fmt: str = "yyyyMMdd") -> tuple[str, str]:
    """The window bounds as text in the table's date format; base 2024-03-01, 1 day -> 20240229, 20240301."""
    lo, hi = window_bounds(base, days)
    pattern = java_date_pattern(fmt)
    py = (pattern.replace("yyyy", "%Y").replace("MM", "%m").replace("dd", "%d")
          .replace("HH", "%H").replace("mm", "%M").replace("ss", "%S"))
    return lo.strftime(py), hi.strftime(py)


def formatted_date_extract(rows: DataFrame, base: DateLike, days: int = 1, fmt: str = "yyyyMMdd",
                           date_column: str = "ds") -> DataFrame:
    """Rows of a table keyed by text dates with lo <= key <= hi compared as text, both ends included."""
    lo, hi = formatted_bounds(base, days, fmt)
    return rows.where(F.col(date_column).between(F.lit(lo), F.lit(hi)))


def sql_window_extract(spark: SparkSession, template: str, base: DateLike | None = None,
                       days: int = 1, fmt: str | None = None) -> DataFrame:
    """Run a user's SQL with ``{min_date}`` and ``{max_date}`` replaced by the window's dates.

    They are replaced wherever they stand, also inside longer quoted text; all other text
    stays as written.  Dates are ``yyyy-MM-dd`` or in the format ``fmt``.
    """
    lo, hi = formatted_bounds(base or today_utc(), days, fmt or "yyyy-MM-dd")
    return spark.sql(template.replace("{min_date}", lo).replace("{max_date}", hi))

