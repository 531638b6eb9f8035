"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.  Division goes through ``try_divide``: with
ANSI mode on, a zero denominator yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty, or only spaces."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")


def is_missing_text(c: str | Column, tokens: tuple[str, ...] = ("", "NA")) -> Column:
    """NULL or one of the feed's missing-value tokens (empty and ``NA``)."""
    c = col(c)
    return c.isNull() | c.isin(*tokens)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; NULL when either side is NULL or it divides by 0."""
    return F.try_divide(col(numerator).cast("double"), col(denominator))


def full_name(first: str | Column = "name_first", last: str | Column = "name_last") -> Column:
    """First and last name joined by one space; NULL parts are skipped, nothing is trimmed."""
    return F.concat_ws(" ", col(first), col(last))


def year_of(date_col: str | Column = "tourney_date") -> Column:
    """Calendar year of a ``yyyyMMdd`` integer date."""
    return F.floor(col(date_col) / 10000).cast("int")


def month_bucket(date_col: str | Column = "tourney_date") -> Column:
    """``yyyy-MM`` from the first six digits of a ``yyyyMMdd`` date."""
    s = col(date_col).cast("string")
    return F.when(
        s.rlike("^[0-9]{6}"), F.concat(F.substring(s, 1, 4), F.lit("-"), F.substring(s, 5, 2))
    )


def decade_bucket(date_col: str | Column = "tourney_date") -> Column:
    """First three digits of the date followed by ``0s`` (19980402 gives ``1990s``)."""
    s = col(date_col).cast("string")
    return F.concat(F.substring(s, 1, 3), F.lit("0s"))


def date_start_micros(date_col: str | Column = "tourney_date") -> Column:
    """Microseconds since the epoch at 00:00 UTC of a ``yyyyMMdd`` date (NULL if not a date).

    Computed from the day number, so it does not depend on the session time zone.
    """
    day = F.try_to_date(col(date_col).cast("string"), "yyyyMMdd")
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def normalized_surface(c: str | Column = "surface") -> Column:
    """Surface trimmed, case folded, reported with an initial capital; NULL when blank."""
    t = F.lower(F.trim(col(c)))
    return F.when(t != "", F.concat(F.upper(F.substring(t, 1, 1)), F.substring(t, 2, 1 << 20)))


def valid_match() -> Column:
    """Both ids and both ranks known, and both sides served at least one point."""
    return (
        F.col("winner_id").isNotNull()
        & F.col("loser_id").isNotNull()
        & F.col("winner_rank").isNotNull()
        & F.col("loser_rank").isNotNull()
        & (F.col("w_svpt") > 0)
        & (F.col("l_svpt") > 0)
    )


def is_upset(margin: int = 20) -> Column:
    """The winner was ranked more than ``margin`` places below the loser (both ranks known)."""
    return F.col("winner_rank") > F.col("loser_rank") + F.lit(margin)


def serve_dominance(prefix: str = "w_") -> Column:
    """Points won on serve over serve points for one side (a fraction)."""
    return ratio(F.col(f"{prefix}1stWon") + F.col(f"{prefix}2ndWon"), f"{prefix}svpt")


def break_point_save_share(prefix: str = "w_") -> Column:
    """Break points saved over break points faced for one side (a fraction)."""
    return ratio(f"{prefix}bpSaved", f"{prefix}bpFaced")
