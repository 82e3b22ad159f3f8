"""Column expressions and statistical distribution helpers."""

from prepkit.functions.columns import (
    bin_index,
    digit_count,
    nan_to_null,
    present,
    round_half_away,
    row_total,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_year,
)
from prepkit.functions.distributions import (
    chi2_sf,
    chi2_sf_col,
    t_two_sided_p,
    t_two_sided_p_col,
)

__all__ = [
    "bin_index",
    "digit_count",
    "nan_to_null",
    "present",
    "round_half_away",
    "row_total",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_year",
    "chi2_sf",
    "chi2_sf_col",
    "t_two_sided_p",
    "t_two_sided_p_col",
]
