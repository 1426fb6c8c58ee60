"""Registry of all archive queries, keyed by name. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epilake.analytics import (
    hierarchy,
    hospitals,
    incidence,
    mobility,
    rollups,
    trends,
    vaccination,
)
from epilake.history import changes, drift
from epilake.models import (
    imputation,
    isotonic,
    nowcast,
    peer_groups,
    projection,
    raking,
    transmission,
    weekly,
)
from epilake.plans import (
    declared_tables,
    delivery_report,
    extracts,
    file_loads,
    rollback,
    silver_replays,
    table_replays,
)
from epilake.quality import (
    ambiguity,
    consistency,
    coverage,
    files,
    keys,
    profile,
    timeliness,
)

_QUERIES = (
    hierarchy.hierarchy_reconciliation,
    hierarchy.hierarchy_fill_totals,
    hierarchy.hierarchy_inherit_health,
    hospitals.hospital_bed_strain,
    incidence.rolling_incidence,
    incidence.outbreak_episodes,
    incidence.weekly_hotspots,
    incidence.approx_incidence_quantiles,
    mobility.mobility_regional_index,
    mobility.mobility_case_lag_correlation,
    rollups.weekly_country_rollup,
    rollups.mortality_by_development,
    trends.daily_panel_gap_fill,
    trends.positivity_and_fatality,
    trends.case_growth_fit,
    trends.case_weekday_pattern,
    vaccination.vaccination_milestones,
    vaccination.vaccine_maker_share,
    vaccination.vaccination_as_of_join,
    changes.merge_change_feed,
    changes.demographics_version_history,
    changes.bronze_as_of_time,
    changes.latest_snapshot,
    drift.stale_column_audit,
    drift.silver_snapshot_diff,
    imputation.life_expectancy_imputation,
    isotonic.cumulative_total_repair,
    nowcast.revision_nowcast,
    peer_groups.location_clusters,
    projection.case_projection_backtest,
    raking.age_structure_raking,
    transmission.transmission_model_fit,
    weekly.admissions_forecast,
    weekly.case_surge_classifier,
    declared_tables.declared_table_constraints,
    delivery_report.load_run_report,
    extracts.incremental_slice_since_yesterday,
    extracts.left_join_fanout,
    file_loads.bronze_load_from_csv_files,
    file_loads.csv_typed_scan,
    file_loads.csv_quarantine,
    silver_replays.silver_wide_create,
    silver_replays.silver_wide_merge,
    silver_replays.silver_incremental_refresh,
    silver_replays.silver_warehouse_export,
    silver_replays.silver_with_location_profile,
    table_replays.bronze_full_history_remerge,
    table_replays.merge_touched_partitions,
    table_replays.merge_fixed_schema,
    table_replays.full_reload_schema_replace,
    table_replays.merge_null_and_repeated_keys,
    table_replays.merge_computed_assignments,
    table_replays.table_compaction,
    rollback.delivery_rollback,
    ambiguity.merge_ambiguous_matches,
    consistency.cumulative_consistency_check,
    consistency.demographics_consistency_check,
    consistency.part_whole_consistency_check,
    consistency.reporting_spikes,
    coverage.silver_join_coverage,
    coverage.silver_dropped_rows,
    files.csv_header_drift,
    files.csv_schema_inference,
    keys.location_key_audit,
    keys.epidemiology_key_repair,
    keys.approx_heavy_locations,
    profile.feed_column_profile,
    profile.approx_reporting_locations,
    timeliness.late_arrival_report,
    timeliness.feed_freshness,
    timeliness.reporting_gaps,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query for query in _QUERIES
}
