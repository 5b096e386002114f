"""Test null handling, tie-breaking and rounding on small tables with hand-calculated results."""

import math
from datetime import date

from cityloom.plans import (
    assets,
    console,
    exploration,
    exports,
    forecasts,
    prices,
    star,
    texts,
    upkeep,
    validation,
)
from cityloom.sources.schemas import INPUT_TABLE_SCHEMAS
from tests.support import assert_same_rows, write_tables


def tables(
    folder, name: str, columns: str, *rows: tuple, **extra_tables: list[dict]
) -> str:
    records = [dict(zip(columns.split(), row)) for row in rows]
    return write_tables(
        folder,
        **dict.fromkeys(INPUT_TABLE_SCHEMAS, []) | extra_tables | {name: records},
    )


def resales(folder, columns: str, *rows: tuple, **extra_tables: list[dict]) -> str:
    rows_with_ids = ((resale_id, *row) for resale_id, row in enumerate(rows, 1))
    return tables(
        folder, "resale_flats", f"resale_id {columns}", *rows_with_ids, **extra_tables
    )


def test_deduplication_is_null_and_nan_safe_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rows = [
        (9, None, math.nan),
        (4, None, math.nan),
        (5, "", math.nan),
        (6, None, None),
        (7, "A", 1.0),
        (8, "a", 1.0),
    ]
    df = upkeep.resale_deduplicate(
        spark, tables(tmp_path, "resale_flats", "resale_id town resale_price", *rows)
    )
    assert_same_rows(
        df.select("resale_id", "copies"), [(4, 2), (5, 1), (6, 1), (7, 1), (8, 1)]
    )


def test_station_history_handles_gaps_corrections_and_reverted_values(spark, tmp_path):
    usage = [
        (9, "Old", 1),
        (1, "Wrong", 3),
        (2, "Old", 3),
        (3, "New", 6),
        (4, None, 7),
        (5, "Old", 9),
        (6, "X", 13),
    ]
    rows = [(*row, "A1", "Red", 2024) for row in usage]
    folder = tables(
        tmp_path,
        "station_usage",
        "usage_id station_name month station_code line_name year",
        *rows,
    )
    january, june, september = (date(2024, month, 1) for month in (1, 6, 9))
    expected = [
        ("A1", january, june, False, "Old", "Red", None),
        ("A1", june, september, False, "New", "Red", "Old"),
        ("A1", september, None, True, "Old", "Red", "New"),
    ]
    assert_same_rows(upkeep.station_history_versions(spark, folder), expected)


def test_large_groups_require_two_rows_per_town_or_over_100_per_town_type(
    spark, tmp_path
):
    rows = (
        [("A", "x", 2.0)] * 100
        + [("A", "x", math.inf)]
        + [("A", "y", -1.0)] * 100
        + [(None, None, None)] * 2
    )
    folder = tables(
        tmp_path, "resale_flats", "town flat_type resale_price", *rows, ("B", "x", 5.0)
    )
    expected = [
        ("town", "A", None, 201, 0.5, -1.0, 2.0),
        ("town", None, None, 2, None, None, None),
        ("town_type", "A", "x", 101, 2.0, 2.0, 2.0),
    ]
    assert_same_rows(prices.large_group_prices(spark, folder), expected)


def test_column_profile_and_value_counts_handle_null_nan_and_empty_strings(
    spark, tmp_path
):
    rows = [("A", 1.0), ("A", math.nan), ("a ", None), ("", math.inf), (None, 1.0)]
    folder = tables(tmp_path, "resale_flats", "town resale_price", *rows)
    profile_df = exploration.column_profile(spark, folder).filter(
        "column_name IN ('town', 'resale_price', 'sector')"
    )
    expected = [
        ("resale_flats", "town", 3, "categorical", 5, 1, 20.0, 3),
        ("resale_flats", "resale_price", 12, "numeric", 5, 2, 40.0, 2),
        ("energy_usage", "sector", 3, "categorical", 0, 0, None, 0),
    ]
    assert_same_rows(profile_df, expected)
    expected_counts = [("town", "A", 2, 3), ("town", "a ", 1, 3), ("town", "", 1, 3)]
    assert_same_rows(exploration.value_counts(spark, folder), expected_counts)


def test_backtest_selects_lowest_error_and_breaks_ties_by_method_order(spark, tmp_path):
    rising = [
        ("up", *reading)
        for reading in [(1, 5.0), (1, 15.0), (2, 20.0), (5, 30.0), (6, 40.0), (7, None)]
    ]
    others = [("flat", month, 7.0) for month in range(1, 5)] + [
        ("short", month, 1.0) for month in (1, 2, 3, 13)
    ]
    rows = [(*row, "Grid", 2024) for row in rising + others]
    folder = tables(
        tmp_path, "energy_usage", "sector month consumption_gwh energy_type year", *rows
    )
    expected = [
        ("up", "sma", 20.0, 30.0, False),
        ("up", "smoothing", 21.9, 24.67, False),
    ]
    expected += [("up", "trend", 0.0, 50.0, True)]
    expected += [
        ("flat", method, 0.0, 7.0, method == "sma")
        for method in ("sma", "smoothing", "trend")
    ]
    assert_same_rows(
        forecasts.energy_forecast_backtest(spark, folder).drop("energy_type"), expected
    )


def test_price_trend_weights_months_equally_and_ignores_gaps(spark, tmp_path):
    sales = [(1, 0.0), (1, 2.0), (2, 5.0), (9, 3.0), (13, 9.0), (10, None)]
    rows = [(f"2024-{month:02d}", price, "A", "x") for month, price in sales]
    folder = tables(
        tmp_path, "resale_flats", "month resale_price town flat_type", *rows
    )
    points = [(1, 1.0, 2.0), (2, 5.0, 3.0), (9, 3.0, 4.0)]
    expected = [
        ("A", "x", date(2024, month, 1), *values, 1.0, 2.0, 4 / 3, 5.0)
        for month, *values in points
    ]
    assert_same_rows(forecasts.town_price_trend_forecast(spark, folder), expected)


def test_town_averages_round_half_away_from_zero_and_ranks_skip_after_ties(
    spark, tmp_path
):
    sales = [
        ("A", 4.0),
        ("A", 4.0),
        ("A", -0.5),
        ("A", math.nan),
        (None, -2.5),
        ("B", None),
    ]
    folder = resales(tmp_path, "town resale_price", *sales)
    expected = [
        ("A", 4, 3.0, 1.0, 1.0),
        (None, 1, -3.0, 1.0, -4.0),
        ("B", 1, None, 1.0, None),
    ]
    assert_same_rows(prices.town_vs_overall_price(spark, folder), expected)
    ranks_df = prices.price_rank_in_town(spark, folder).select(
        "resale_id", "price_rank", "town_avg"
    )
    assert_same_rows(
        ranks_df,
        [
            (1, 1, 3.0),
            (2, 1, 3.0),
            (3, 3, 3.0),
            (4, 4, 3.0),
            (5, 1, -3.0),
            (6, 1, None),
        ],
    )


def test_price_filters_exclude_values_equal_to_mean_or_threshold(spark, tmp_path):
    folder = resales(
        tmp_path, "resale_price", (0.0,), (3.0,), (2.0,), (3.0,), (math.inf,)
    )
    above_avg_df = prices.above_average_resales(spark, folder).select(
        "resale_id", "list_position"
    )
    assert_same_rows(above_avg_df, [(2, 1), (4, 2)])
    query_df = console.sql_console_query(spark, folder, above=2).select(
        "row_no", "resale_id", "truncated"
    )
    assert_same_rows(query_df, [(1, 2, False), (2, 4, False)])


def test_staging_and_pivot_round_half_to_even(spark, tmp_path):
    sales = [
        ("A", "MICRO", 2.0),
        ("A", "MICRO", 3.0),
        ("A", "1 BED", 3.5),
        ("", "MICRO", 1.005),
        ("B", "MICRO", None),
    ]
    folder = resales(
        tmp_path, "town flat_type resale_price", *sales, (None, "MICRO", 9.0)
    )
    pivot_df = prices.town_type_price_pivot(spark, folder).select(
        "town", "micro", "bed_1"
    )
    assert_same_rows(pivot_df, [("A", 2.0, 4.0), ("", 1.0, None)])
    stats_df = assets.asset_refresh_town_type_stats(spark, folder).select(
        "town", "txn_count", "avg_price"
    )
    assert_same_rows(
        stats_df, [("A", 2, 2.5), ("A", 1, 3.5), ("", 1, 1.0), ("B", 0, None)]
    )
    expected_index = [("A", 3.0, 3, 100.0), ("", 1.0, 1, 33.3), ("B", None, 0, None)]
    assert_same_rows(assets.asset_refresh_price_index(spark, folder), expected_index)


def test_energy_sums_are_zero_when_all_values_are_missing(spark, tmp_path):
    rows = [(2024, "a", 1.0, None), (2024, "a", 0.015, math.nan), (None, "a", 5.0, 5.0)]
    folder = tables(
        tmp_path, "energy_usage", "year sector consumption_gwh cost_million_sgd", *rows
    )
    assert_same_rows(
        assets.asset_refresh_energy_trends(spark, folder), [(2024, "a", 1.02, 0.0, 0.0)]
    )


def test_star_schema_price_per_sqm_is_zero_for_zero_floor_area(spark, tmp_path):
    sales = [
        ("2024-01", "A", "x", 1.0, 8.0),
        ("2024-01", "A", "x", 4.0, 0.0),
        ("2024-13", "A", "x", 9.0, 1.0),
    ]
    folder = resales(
        tmp_path, "month town flat_type resale_price floor_area_sqm", *sales
    )
    assert_same_rows(
        star.star_monthly_prices(spark, folder),
        [("A", 2024, 1, 2, 3.0, 1.0, 4.0, 0.06)],
    )


def test_quartiles_interpolate_and_price_on_iqr_bound_is_not_an_outlier(
    spark, tmp_path
):
    folder = resales(
        tmp_path,
        "town resale_price",
        *zip("AAAABB", [-2.0, 2.0, 3.0, 7.0, 4.0, math.inf]),
    )
    outliers_df = exploration.price_iqr_outliers(spark, folder)
    assert_same_rows(outliers_df, [(1, "A", -2.0, "low", -1.0, 7.0)])
    expected_stats = [
        ("A", 4, 2.5, 2.5, 10.25, 10.25**0.5, 3.0, 0.0),
        ("B", 1, 4.0, 4.0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        exploration.price_distribution_stats(spark, folder), expected_stats
    )
    summary_df = (
        exploration.numeric_summary(spark, folder)
        .filter("value_count > 0")
        .drop("table_name")
    )
    assert_same_rows(
        summary_df, [("resale_price", 5, 2.8, 10.7**0.5, -2.0, 2.0, 3.0, 4.0, 7.0)]
    )


def test_histogram_trendlines_and_correlations_for_four_points(spark, tmp_path):
    points = [
        ("x", 0.0, 1.0),
        ("x", 20.0, 2.0),
        ("y", 20.0, 2.0),
        (None, 40.0, 7.0),
        ("y", None, 9.0),
    ]
    folder = resales(tmp_path, "flat_type floor_area_sqm resale_price", *points)
    bins = [
        ("x", 0, 0.0, 2.0, 1),
        ("x", 10, 20.0, 22.0, 1),
        ("y", 10, 20.0, 22.0, 1),
        (None, 19, 38.0, 40.0, 1),
    ]
    assert_same_rows(exploration.area_histogram(spark, folder), bins)
    assert_same_rows(
        exploration.area_price_trendlines(spark, folder),
        [("x", 2, 0.05, 1.0), ("y", 1, None, None)],
    )
    area_corr_df = (
        exploration.correlation_matrix(spark, folder)
        .filter("column_a = 'floor_area_sqm'")
        .drop("column_a")
    )
    expected = [("floor_area_sqm", 4, 1.0, 1.0), ("lease_commence_date", 0, None, None)]
    assert_same_rows(
        area_corr_df, [*expected, ("resale_price", 4, 120 / (800 * 22) ** 0.5, 1.0)]
    )


def test_price_band_boundaries_corrections_and_purges(spark, tmp_path):
    sales = [
        ("VELMOR QUAY", "2024-01", -1.0),
        ("VELMOR QUAY", None, 400_000.0),
        (None, "2024-01", 400_000.5),
    ]
    folder = resales(
        tmp_path, "town month resale_price", *sales, ("B", "", -1.0), ("B", "", None)
    )
    banded_df = prices.resale_wrangle(spark, folder).select(
        "resale_id", "year", "price_band", "is_mature"
    )
    assert_same_rows(banded_df, [(2, None, "Budget", True), (3, 2024, "Mid", False)])
    clean_df = upkeep.resale_correct_and_purge(spark, folder).drop("month", "town")
    assert_same_rows(
        clean_df,
        [
            (1, 660_000.0, True),
            (2, 400_000.0, False),
            (3, 400_000.5, False),
            (5, None, False),
        ],
    )


def test_key_and_range_checks_ignore_nulls_and_compare_towns_untrimmed(spark, tmp_path):
    extras = {
        "area_population": [{"planning_area": "North"}],
        "resale_resent": [{"resale_id": 9}, {"resale_id": None}],
    }
    sales = [
        ("NORTH", 0.0, 300.0),
        ("north ", math.nan, 300.5),
        ("", 1.0, None),
        (None, None, 0.0),
    ]
    folder = resales(tmp_path, "town resale_price floor_area_sqm", *sales, **extras)
    expected_orphans = [
        ("resale_area", "north ", 1),
        ("resale_area", "", 1),
        ("resent_resale", "9", 1),
    ]
    assert_same_rows(validation.orphan_key_report(spark, folder), expected_orphans)
    violations_df = validation.validation_suite(spark, folder).filter(
        "status IN ('warn', 'fail')"
    )
    expected = {
        "null:town": 1,
        "null:flat_type": 4,
        "null:resale_price": 2,
        "town_diversity": 3,
    }
    expected |= {"non_positive_price": 1, "invalid_floor_area": 2, "missing_town": 2}
    assert dict(violations_df.select("check_name", "found").collect()) == expected


def test_ridership_as_of_lookup_and_differences_across_month_gaps(spark, tmp_path):
    usage = [(1, None, 2023, 1, 1), (2, "Old", 2023, 2, None), (3, "New", 2024, 2, 5)]
    columns = "usage_id station_name year month tap_in_count tap_out_count station_code line_name"
    folder = tables(
        tmp_path, "station_usage", columns, *((*row, 1, "A1", "Red") for row in usage)
    )
    names_df = upkeep.ridership_as_of_lookup(spark, folder).select(
        "usage_id", "name_then", "name_year_before"
    )
    assert_same_rows(names_df, [(1, None, None), (2, "Old", None), (3, "New", "Old")])
    trips_df = forecasts.ridership_weighted_average(spark, folder, window=2).select(
        "trips", "wma", "difference"
    )
    assert_same_rows(trips_df, [(2.0, None, None), (6.0, 14 / 3, 4.0)])


def test_late_arriving_row_for_earlier_year_does_not_overwrite_address(spark, tmp_path):
    rows = [
        (1, "Hill", 2022, "B", "2"),
        (2, "Hill", 2023, "B", None),
        (9, "Hill", 2020, "A", "1"),
    ]
    folder = tables(
        tmp_path,
        "school_enrollment",
        "enrollment_id school_name year address postal_code",
        *rows,
    )
    assert_same_rows(
        upkeep.school_address_overwrite(spark, folder), [("Hill", "B", None, "A", 2022)]
    )


def test_only_csv_converts_empty_strings_to_null(spark, tmp_path):
    folder = tables(
        tmp_path,
        "module_feedback",
        "feedback_id module_name comment",
        (1, "", 'NULL "x"\n'),
    )
    converted_df = exports.format_conversion(spark, folder).select(
        "format", "module_name", "comment"
    )
    expected_names = {"csv": None, "json": "", "parquet": ""}
    assert_same_rows(
        converted_df,
        [
            (file_format, name, 'NULL "x"\n')
            for file_format, name in expected_names.items()
        ],
    )


def test_top_terms_break_weight_ties_alphabetically(spark, tmp_path):
    folder = tables(
        tmp_path, "city_texts", "text_id text", (1, "Bus to a Bust!"), (2, "the")
    )
    expected = [
        (1, rank, term, 3**-0.5)
        for rank, term in enumerate(["bus", "bus bust", "bust"], 1)
    ]
    assert_same_rows(texts.text_top_terms(spark, folder), expected)
