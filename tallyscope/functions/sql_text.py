"""SQL text for plain-SQL statements of what a job returns (DuckDB dialect).

The fragments mirror ``measures.py`` in portable SQL (DuckDB dialect): parse
measure text, and round quotients half away from zero with integer division
on whole tenths so results match the exact decimal arithmetic of the jobs.
"""

from __future__ import annotations

# One row per delivered record: copies are exact, so DISTINCT keeps one of each.
CODED = "(SELECT DISTINCT * FROM coded_records)"
CORRECTIONS = "(SELECT DISTINCT * FROM count_corrections)"
LABELLED = "(SELECT DISTINCT * FROM labelled_rows)"


def parse(x: str) -> str:
    """Measure text as a decimal with one place; malformed text gives NULL."""
    return f"CAST(round(TRY_CAST(trim({x}) AS DECIMAL(38,10)), 1) AS DECIMAL(18,1))"


def tenths(x: str) -> str:
    return f"CAST(round(({x}) * 10) AS HUGEINT)"


def rounded_quotient(n: str, d: str) -> str:
    """``n / d`` for whole numbers, rounded half away from zero; NULL on a zero divisor."""
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE "
        f"(CASE WHEN ({n}) < 0 THEN -1 ELSE 1 END) * (CASE WHEN ({d}) < 0 THEN -1 ELSE 1 END) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def growth(a: str, b: str) -> str:
    return f"CAST({rounded_quotient(f'({tenths(b)} - {tenths(a)}) * 1000', tenths(a))} AS DOUBLE) / 10"


def projection(a: str, b: str) -> str:
    return f"CAST({rounded_quotient(f'{tenths(b)} * {tenths(b)}', tenths(a))} AS DOUBLE) / 10"


def share(part: str, whole: str) -> str:
    return f"CAST({rounded_quotient(f'{tenths(part)} * 1000', tenths(whole))} AS DOUBLE) / 10"


def trend(a: str, b: str, c: str) -> str:
    return f"CAST({rounded_quotient(f'4 * {tenths(c)} + {tenths(b)} - 2 * {tenths(a)}', '3')} AS DOUBLE) / 10"


def area_panel_sql(measure: str = "p0010001") -> str:
    """Areas present in all three periods with their per-period sums (as DOUBLE)."""
    return f"""
    SELECT stusab,
           CAST(sum(CASE WHEN period = 2000 THEN v END) AS DOUBLE) AS pop_2000,
           CAST(sum(CASE WHEN period = 2010 THEN v END) AS DOUBLE) AS pop_2010,
           CAST(sum(CASE WHEN period = 2020 THEN v END) AS DOUBLE) AS pop_2020
    FROM (SELECT period, stusab, {parse(measure)} AS v FROM {CODED} WHERE stusab IS NOT NULL)
    GROUP BY stusab
    HAVING count(*) FILTER (WHERE period = 2000) > 0
       AND count(*) FILTER (WHERE period = 2010) > 0
       AND count(*) FILTER (WHERE period = 2020) > 0
    """
