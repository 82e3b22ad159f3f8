"""Each job that SQL can state is compared with its reference SQL in DuckDB,
on the small tables and on the copy with nulls, repeated rows and keys."""

import pytest

from conftest import duck, same_rows
from prepkit.plans import air, brokers, colleges, districts, foot, ports, profiles, shops, specimens, universities, water
from prepkit.streaming import jobs as streams

CASES = [
    (ports.port_traffic_cube, ports.PORT_TRAFFIC_CUBE_SQL),
    (foot.histogram_visitor_totals, foot.VISITOR_HISTOGRAM_SQL),
    (ports.histogram_equal_bins, ports.EQUAL_BINS_SQL),
    (shops.count_distinct_shops, shops.DISTINCT_TEXT_VALUES_SQL),
    (shops.shop_counts_with_share, shops.CITY_SHARES_SQL),
    (ports.rank_within_bin, ports.RANK_WITHIN_BIN_SQL),
    (universities.global_rank_registered, universities.GLOBAL_RANK_SQL),
    (ports.top_ports_by_arrivals, ports.TOP_PORTS_SQL),
    (foot.row_total_visitors, foot.ROW_TOTAL_SQL),
    (universities.sentinel_roundtrip, universities.SENTINEL_ENCODED_SQL),
    (water.drop_missing_tests, water.TESTS_WITHOUT_MISSING_SQL),
    (water.fill_constant_tests, water.TESTS_FILLED_WITH_ZERO_SQL),
    (water.fill_mean_tests, water.TESTS_FILLED_WITH_MEAN_SQL),
    (water.fill_class_mean_tests, water.TESTS_FILLED_WITH_CLASS_MEAN_SQL),
    (water.fill_regression_tests, water.TESTS_FILLED_BY_REGRESSION_SQL),
    (foot.smooth_bin_mean, foot.SMOOTH_MEAN_SQL),
    (foot.smooth_bin_median, foot.SMOOTH_MEDIAN_SQL),
    (foot.smooth_bin_boundary, foot.SMOOTH_BOUNDARY_SQL),
    (ports.smooth_regression_tonnage, ports.FITTED_TONNAGE_SQL),
    (water.class_mean_attach, water.CLASS_MEAN_ATTACHED_SQL),
    (ports.smoothed_then_scaled_traffic, ports.SMOOTHED_SCALED_SQL),
    (foot.district_visitor_cube, foot.DISTRICT_CUBE_SQL),
    (air.pollutant_correlation_by_station, air.STATION_CORRELATION_SQL),
    (streams.stream_cell_totals, streams.CELL_DAY_TOTALS_SQL),
    (streams.stream_station_hourly_means, streams.STATION_HOURLY_SQL),
    (air.air_signal_stack, air.SIGNAL_STACK_SQL),
    (brokers.min_max_scale, brokers.MIN_MAX_RATIOS_SQL),
    (colleges.z_score, colleges.COLLEGE_Z_SQL),
    (specimens.z_score_fit_on_train, specimens.SPECIMENS_STANDARDISED_SQL),
    (universities.decimal_scale, universities.DECIMAL_SCALED_SQL),
    (ports.named_view_query, ports.COAST_MONTHLY_SQL),
    (brokers.correlation_matrix_ratios, brokers.RATIO_CORRELATION_SQL),
    (colleges.target_correlations, colleges.TARGET_CORRELATIONS_SQL),
    (colleges.candidate_features, colleges.CANDIDATE_FEATURES_SQL),
    (colleges.fitted_lines, colleges.FITTED_LINES_SQL),
    (foot.scatter_grid_counts, foot.SCATTER_GRID_SQL),
    (shops.contingency_table_shops, shops.CITY_DESIGNATION_TABLE_SQL),
    (water.water_quality_cleaning, water.CLEANED_TESTS_SQL),
    (ports.port_traffic_smoothing, ports.PORT_SMOOTHING_SQL),
    (foot.foot_traffic_correlation, foot.FOOT_CORRELATION_SQL),
    (universities.university_enrolment_cube, universities.ENROLMENT_CUBE_SQL),
    (ports.port_traffic_normalisation, ports.NORMALISED_TRAFFIC_SQL),
    (ports.table_load_rerun, ports.ALL_REPORTS_SQL),
    (ports.restated_port_reports, ports.LATEST_REPORTS_SQL),
    (ports.port_seasonal_table, ports.SEASONAL_TABLE_SQL),
    (air.air_gap_fill, air.FILLED_READINGS_SQL),
    (foot.cell_hourly_profile, foot.HOURLY_PROFILE_SQL),
    (foot.late_load_corrections, foot.LATE_CORRECTIONS_SQL),
    (shops.city_spelling_repair, shops.CITY_SPELLINGS_SQL),
    (colleges.college_model_table, colleges.MODEL_TABLE_SQL),
    (brokers.ratio_outlier_report, brokers.RATIO_OUTLIERS_SQL),
    (water.fill_method_comparison, water.FILL_ERRORS_SQL),
    (profiles.table_profile, profiles.TABLE_PROFILE_SQL),
    (districts.district_monthly_panel, districts.DISTRICT_PANEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    got = job(spark, base)
    expected = duck(base).sql(sql)
    assert got.columns == expected.columns
    assert same_rows([tuple(r) for r in got.collect()], expected.fetchall())
