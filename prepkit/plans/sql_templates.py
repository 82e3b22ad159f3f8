"""Builders of reference SQL shared by several jobs (DuckDB dialect)."""

from __future__ import annotations


def correlation_sql(table: str, cols: list[str], by: str | None = None) -> str:
    """Reference SQL for an ordered-pair Pearson matrix over complete pairs."""
    key = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    parts = []
    for a in cols:
        for b in cols:
            n = f"regr_count({b}, {a})"
            sxx, syy, sxy = f"regr_sxx({b}, {a})", f"regr_syy({b}, {a})", f"regr_sxy({b}, {a})"
            ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
            r = "1.0" if a == b else f"{sxy} / sqrt({sxx} * {syy})"
            parts.append(
                f"SELECT {key}'{a}' AS col_a, '{b}' AS col_b, CASE WHEN {ok} THEN {r} END AS r, "
                f"CAST({n} AS BIGINT) AS n FROM {table}{group}"
            )
    return "\n UNION ALL ".join(parts)
