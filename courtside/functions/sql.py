"""Text fragments shared by the DuckDB statements that restate operators in SQL.

Each operator module keeps the SQL that states what it returns beside its
code; these helpers keep the common parts of those statements identical.
"""

from __future__ import annotations


def half_up(expr: str, scale: int) -> str:
    """DuckDB rounding that agrees with Spark's ``round`` on doubles.

    Spark rounds the shortest decimal form of a double half away from zero;
    going through VARCHAR and DECIMAL reproduces that in DuckDB.
    """
    return f"round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,18)), {scale})::DOUBLE"


def current(table: str) -> str:
    """Latest delivery per (tourney_id, match_num) of one delivery log."""
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY tourney_id, match_num ORDER BY loaded_at DESC) = 1)"
    )


VALID = (
    "winner_id IS NOT NULL AND loser_id IS NOT NULL AND winner_rank IS NOT NULL "
    "AND loser_rank IS NOT NULL AND w_svpt > 0 AND l_svpt > 0"
)

DRAWS = (
    "(SELECT 'main' AS draw, * FROM tour_matches UNION ALL "
    "SELECT 'qual' AS draw, * FROM qual_matches)"
)

BLANK = "(surface IS NULL OR trim(surface) = '')"

NORMALIZED_SURFACE = (
    "CASE WHEN lower(trim(surface)) <> '' THEN "
    "upper(substr(lower(trim(surface)), 1, 1)) || substr(lower(trim(surface)), 2) END"
)
