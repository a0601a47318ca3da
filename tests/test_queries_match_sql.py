"""Every job against its brute-force SQL, run by DuckDB on the same tables."""

import pytest

from hotgrid.plans import hotcells, hotcells_sql, hotzones, hotzones_sql, spatial, spatial_sql
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "pickup_cells": (hotcells.pickup_cells, hotcells_sql.PICKUP_CELLS_SQL),
    "pickup_cells_day_of_year": (hotcells.pickup_cells_day_of_year, hotcells_sql.PICKUP_CELLS_DAY_OF_YEAR_SQL),
    "clipped_pickup_cells": (hotcells.clipped_pickup_cells, hotcells_sql.CLIPPED_PICKUP_CELLS_SQL),
    "pickup_cell_counts": (hotcells.pickup_cell_counts, hotcells_sql.PICKUP_CELL_COUNTS_SQL),
    "cell_count_moments": (hotcells.cell_count_moments, hotcells_sql.CELL_COUNT_MOMENTS_SQL),
    "cell_count_moments_full_grid": (hotcells.cell_count_moments_full_grid, hotcells_sql.CELL_COUNT_MOMENTS_FULL_GRID_SQL),
    "cell_neighborhood_sums": (hotcells.cell_neighborhood_sums, hotcells_sql.CELL_NEIGHBORHOOD_SUMS_SQL),
    "hot_cell_scores_all": (hotcells.hot_cell_scores_all, hotcells_sql.HOT_CELL_SCORES_ALL_SQL),
    "hot_cell_scores_full_grid_all": (hotcells.hot_cell_scores_full_grid_all, hotcells_sql.HOT_CELL_SCORES_FULL_GRID_ALL_SQL),
    "hot_cell_analysis": (hotcells.hot_cell_analysis, hotcells_sql.HOT_CELL_ANALYSIS_SQL),
    "hot_cell_analysis_full_grid": (hotcells.hot_cell_analysis_full_grid, hotcells_sql.HOT_CELL_ANALYSIS_FULL_GRID_SQL),
    "hot_cell_analysis_deduplicated": (hotcells.hot_cell_analysis_deduplicated, hotcells_sql.HOT_CELL_ANALYSIS_DEDUPLICATED_SQL),
    "hot_cells_day_of_year": (hotcells.hot_cells_day_of_year, hotcells_sql.HOT_CELLS_DAY_OF_YEAR_SQL),
    "hot_cells_per_month": (hotcells.hot_cells_per_month, hotcells_sql.HOT_CELLS_PER_MONTH_SQL),
    "significant_hot_cells": (hotcells.significant_hot_cells, hotcells_sql.SIGNIFICANT_HOT_CELLS_SQL),
    "hot_zone_analysis": (hotzones.hot_zone_analysis, hotzones_sql.HOT_ZONE_COUNTS_SQL),
    "hot_zone_analysis_deduplicated": (hotzones.hot_zone_analysis_deduplicated, hotzones_sql.HOT_ZONE_COUNTS_DEDUPLICATED_SQL),
    "hot_zones_by_count": (hotzones.hot_zones_by_count, hotzones_sql.HOT_ZONES_BY_COUNT_SQL),
    "hot_zones_top10": (hotzones.hot_zones_top10, hotzones_sql.HOT_ZONES_TOP10_SQL),
    "hot_zones_with_empty": (hotzones.hot_zones_with_empty, hotzones_sql.HOT_ZONES_WITH_EMPTY_SQL),
    "duplicate_zone_lines": (hotzones.duplicate_zone_lines, hotzones_sql.DUPLICATE_ZONE_LINES_SQL),
    "hot_zones_per_day": (hotzones.hot_zones_per_day, hotzones_sql.HOT_ZONES_PER_DAY_SQL),
    "hot_zones_per_hour": (hotzones.hot_zones_per_hour, hotzones_sql.HOT_ZONES_PER_HOUR_SQL),
    "zone_pickup_pairs": (hotzones.zone_pickup_pairs, hotzones_sql.ZONE_PICKUP_PAIRS_SQL),
    "pickup_zone_membership": (hotzones.pickup_zone_membership, hotzones_sql.PICKUP_ZONE_MEMBERSHIP_SQL),
    "pickups_outside_zones": (hotzones.pickups_outside_zones, hotzones_sql.PICKUPS_OUTSIDE_ZONES_SQL),
    "range_query_points": (spatial.range_query_points, spatial_sql.RANGE_QUERY_POINTS_SQL),
    "distance_query_points": (spatial.distance_query_points, spatial_sql.DISTANCE_QUERY_POINTS_SQL),
    "range_join_pairs": (spatial.range_join_pairs, spatial_sql.RANGE_JOIN_PAIRS_SQL),
    "range_join_pairs_normalized": (spatial.range_join_pairs_normalized, spatial_sql.RANGE_JOIN_PAIRS_NORMALIZED_SQL),
    "distance_join_pairs": (spatial.distance_join_pairs, spatial_sql.DISTANCE_JOIN_PAIRS_SQL),
    "distance_join_categories": (spatial.distance_join_categories, spatial_sql.DISTANCE_JOIN_CATEGORIES_SQL),
    "area_point_counts": (spatial.area_point_counts, spatial_sql.AREA_POINT_COUNTS_SQL),
    "landmark_neighbor_counts": (spatial.landmark_neighbor_counts, spatial_sql.LANDMARK_NEIGHBOR_COUNTS_SQL),
    "landmark_grid_counts": (spatial.landmark_grid_counts, spatial_sql.LANDMARK_GRID_COUNTS_SQL),
    "range_query_report": (spatial.range_query_report, spatial_sql.RANGE_QUERY_REPORT_SQL),
    "range_join_report": (spatial.range_join_report, spatial_sql.RANGE_JOIN_REPORT_SQL),
    "distance_query_report": (spatial.distance_query_report, spatial_sql.DISTANCE_QUERY_REPORT_SQL),
    "distance_join_report": (spatial.distance_join_report, spatial_sql.DISTANCE_JOIN_REPORT_SQL),
    "sql_spatial_functions": (spatial.sql_spatial_functions, spatial_sql.SQL_SPATIAL_FUNCTIONS_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_brute_force_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)
