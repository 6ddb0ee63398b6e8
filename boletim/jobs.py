"""Batch jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``daily_panel``,
``panel_lines`` and ``topic_messages`` (one ``NAME.parquet`` each), reads
the tables it needs and returns the result as a lazy DataFrame.  Jobs that
take a report date default to :data:`boletim.config.DEFAULT_REPORT_DATE`.
Jobs
that load or rewrite a table do so in a new database of their own and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.config import DEATHS_TOPIC, DEFAULT_REPLACE_DATE, DEFAULT_REPORT_DATE, STATES_TOPIC, run_folder
from boletim.operators import allocation, approx, checks, curation, delays, growth, isotonic, outbreaks, phases, quality
from boletim.operators import rankings, reconciliation, releases, rollups, series, smoothing, snapshots
from boletim.operators.levels import drop_header_rows
from boletim.plans import ingest, maintenance, publish, reports
from boletim.schema import PANEL_COLUMNS, STORED_COLUMNS
from boletim.sinks.tables import append_table, clustered_for_write, create_partitioned_table, run_database
from boletim.sources.extracts import (
    dated_release_rows,
    panel_rows_from_lines,
    scan_extracts,
)
from boletim.sources.panel import read_extract_lines_table, read_panel, table_path
from boletim.sources.topics import read_topic_dump
from boletim.streaming import topic_jobs


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, table_path(data_dir, "daily_panel"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract_lines_table(spark, table_path(data_dir, "panel_lines"))


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_dump(spark, table_path(data_dir, "topic_messages"))


def main_table(spark: SparkSession, data_dir: str) -> str:
    """Name of a new main table that holds the panel, partitioned by state code."""
    table = f"{run_database(spark)}.main_panel"
    create_partitioned_table(spark, table, STORED_COLUMNS, "coduf")
    rows = clustered_for_write(panel(spark, data_dir), "coduf", ["codmun", "data"])
    append_table(rows.select(*STORED_COLUMNS), table)
    return table


def publish_targets(spark: SparkSession, database: str) -> publish.PublishTargets:
    folder = run_folder(spark, "cards")
    return publish.PublishTargets(f"{database}.recovery", f"{folder}/cases", topic_folder=f"{folder}/deaths")


# Snapshots and reports on one date.


def national_snapshot(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return snapshots.national_snapshot(panel(spark, data_dir), as_of)


def state_snapshot(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return snapshots.state_snapshot(panel(spark, data_dir), as_of)


def municipality_snapshot(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return snapshots.municipality_snapshot(panel(spark, data_dir), as_of)


def national_cards(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return reports.national_cards(panel(spark, data_dir), as_of)


def publish_national_cards(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    targets = publish_targets(spark, run_database(spark))
    return publish.publish_national_cards(spark, panel(spark, data_dir), as_of, targets)


def publish_state_report(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return publish.print_state_report(panel(spark, data_dir), as_of)


def extracts_to_state_report(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    database = run_database(spark)
    targets = publish_targets(spark, database)
    return publish.load_and_report(spark, lines(spark, data_dir), as_of, f"{database}.main_panel", targets)


def latest_national_cards(spark, data_dir):
    return reports.latest_national_cards(panel(spark, data_dir))


def state_report(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return reports.state_report(panel(spark, data_dir), as_of)


def latest_state_report(spark, data_dir):
    return reports.latest_state_report(panel(spark, data_dir))


def state_report_history(spark, data_dir):
    return maintenance.save_state_report_history(spark, panel(spark, data_dir), f"{run_database(spark)}.state_reports")


def deaths_card_message(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    messages = reports.deaths_card_messages(reports.national_cards(panel(spark, data_dir), as_of))
    return publish.publish_messages(messages, DEATHS_TOPIC, folder=run_folder(spark, "deaths-cards"))


def publish_missing_deaths_cards(spark, data_dir):
    missing = reports.missing_deaths_cards(panel(spark, data_dir), topic(spark, data_dir))
    return publish.publish_messages(missing, DEATHS_TOPIC, folder=run_folder(spark, "missing-cards"))


def state_report_messages(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    messages = reports.state_report_messages(panel(spark, data_dir), as_of)
    return publish.publish_messages(messages, STATES_TOPIC, folder=run_folder(spark, "state-reports"))


def panel_rates(spark, data_dir):
    return snapshots.panel_rates(panel(spark, data_dir))


def state_mortality_ranking(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return rankings.state_mortality_ranking(panel(spark, data_dir), as_of)


def municipality_incidence_top(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return rankings.municipality_incidence_top(panel(spark, data_dir), as_of)


def smoothed_municipal_mortality(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return smoothing.smoothed_municipal_mortality(panel(spark, data_dir), as_of)


# Time series.


def national_time_series(spark, data_dir):
    return series.national_time_series(panel(spark, data_dir))


def state_time_series(spark, data_dir):
    return series.state_time_series(panel(spark, data_dir))


def moving_average_new_cases(spark, data_dir):
    return series.moving_average_new_cases(panel(spark, data_dir))


def peak_day_per_state(spark, data_dir):
    return series.peak_day_per_state(panel(spark, data_dir))


def first_case_date_per_municipality(spark, data_dir):
    return series.first_case_date_per_municipality(panel(spark, data_dir))


def latest_date_per_place(spark, data_dir):
    rows = drop_header_rows(panel(spark, data_dir))
    return series.latest_date_per_place(rows, snapshots.latest_report_date_value(rows))


def missing_report_days(spark, data_dir):
    return series.missing_report_days(panel(spark, data_dir))


def gap_filled_series(spark, data_dir):
    return series.gap_filled_series(panel(spark, data_dir))


def monotone_cumulative_repair(spark, data_dir):
    return isotonic.monotone_cumulative_repair(panel(spark, data_dir))


def district_outbreak_scan(spark, data_dir):
    return outbreaks.district_outbreak_scan(panel(spark, data_dir))


def weekly_growth_per_state(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return growth.weekly_growth_per_state(panel(spark, data_dir), as_of)


def doubling_time_per_state(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return growth.doubling_time_per_state(panel(spark, data_dir), as_of)


def epidemic_phases(spark, data_dir):
    return phases.epidemic_phases(panel(spark, data_dir))


def delay_adjusted_lethality(spark, data_dir):
    return delays.delay_adjusted_lethality(panel(spark, data_dir))


# Rollups.


def epi_week_summary(spark, data_dir):
    return rollups.epi_week_summary(panel(spark, data_dir))


def health_district_rollup(spark, data_dir):
    return rollups.health_district_rollup(panel(spark, data_dir))


def region_rollup(spark, data_dir):
    return rollups.region_rollup(panel(spark, data_dir))


def metro_vs_interior(spark, data_dir):
    return rollups.metro_vs_interior(panel(spark, data_dir))


def unassigned_case_allocation(spark, data_dir):
    return allocation.unassigned_case_allocation(panel(spark, data_dir))


# Checks.


def new_vs_cumulative_check(spark, data_dir):
    return checks.new_vs_cumulative_check(panel(spark, data_dir))


def cumulative_decrease_check(spark, data_dir):
    return checks.cumulative_decrease_check(panel(spark, data_dir))


def state_municipality_reconciliation(spark, data_dir):
    return checks.state_municipality_reconciliation(panel(spark, data_dir))


def national_vs_states_check(spark, data_dir):
    return checks.national_vs_states_check(panel(spark, data_dir))


def panel_store_reconciliation(spark, data_dir):
    newest = topic_jobs.newest_panel_rows(topic(spark, data_dir))
    return reconciliation.panel_store_reconciliation(
        panel(spark, data_dir), dated_release_rows(lines(spark, data_dir)), newest
    )


def epi_week_consistency_check(spark, data_dir):
    return quality.epi_week_consistency_check(panel(spark, data_dir))


def population_consistency_check(spark, data_dir):
    return quality.population_consistency_check(panel(spark, data_dir))


def place_name_conflicts(spark, data_dir):
    return quality.place_name_conflicts(panel(spark, data_dir))


def duplicate_key_report(spark, data_dir):
    return quality.duplicate_key_report(panel(spark, data_dir))


def dedupe_panel(spark, data_dir):
    return maintenance.dedupe_table(spark, main_table(spark, data_dir)).select(*PANEL_COLUMNS)


def purge_header_rows(spark, data_dir):
    return maintenance.purge_header_rows(spark, main_table(spark, data_dir)).select(*PANEL_COLUMNS)


def panel_quality_profile(spark, data_dir):
    return maintenance.write_profile(panel(spark, data_dir), f"{run_database(spark)}.daily_panel")


def validate_panel_schema(spark, data_dir):
    return quality.validate_panel_schema(spark, spark.read.parquet(table_path(data_dir, "daily_panel")))


def curated_panel(spark, data_dir):
    database, rows = run_database(spark), panel(spark, data_dir)
    curation.rejected_rows(rows).write.saveAsTable(f"{database}.quarantine")
    curation.curated_panel(rows).write.saveAsTable(f"{database}.curated_panel")
    return spark.table(f"{database}.curated_panel")


# Approximate aggregates.


def approx_distinct_municipalities(spark, data_dir):
    return approx.approx_distinct_municipalities(panel(spark, data_dir))


def approx_incidence_quantiles(spark, data_dir, as_of=DEFAULT_REPORT_DATE):
    return approx.approx_incidence_quantiles(panel(spark, data_dir), as_of)


def approx_heavy_districts(spark, data_dir):
    return approx.approx_heavy_districts(panel(spark, data_dir))


# Extract lines.


def scan_delimited_extracts(spark, data_dir):
    return scan_extracts(lines(spark, data_dir))


def ingest_panel_files(spark, data_dir):
    return ingest.ingest_panel_files(spark, lines(spark, data_dir), f"{run_database(spark)}.main_panel")


def append_release_by_state(spark, data_dir):
    return ingest.append_panel_lines(spark, lines(spark, data_dir), main_table(spark, data_dir))


def ingest_by_municipality(spark, data_dir):
    return ingest.ingest_by_municipality(spark, lines(spark, data_dir), f"{run_database(spark)}.by_municipality")


def ingest_audit_per_file(spark, data_dir):
    log = f"{run_database(spark)}.load_log"
    ingest.append_load_log(spark, ingest.ingest_audit_per_file(lines(spark, data_dir)), log)
    return spark.table(log)


def quarantine_bad_lines(spark, data_dir):
    database = run_database(spark)
    ingest.validated_ingest(spark, lines(spark, data_dir), f"{database}.main_panel", f"{database}.quarantine")
    return spark.table(f"{database}.quarantine")


def state_report_partitions(spark, data_dir):
    return ingest.state_report_partitions(lines(spark, data_dir))


def release_revision_diff(spark, data_dir):
    return releases.release_revision_diff(dated_release_rows(lines(spark, data_dir)))


def incremental_release_upsert(spark, data_dir):
    table = main_table(spark, data_dir)
    return maintenance.upsert_release(spark, table, lines(spark, data_dir)).select(*PANEL_COLUMNS)


def panel_version_history(spark, data_dir):
    table = f"{run_database(spark)}.panel_history"
    releases.panel_version_history(dated_release_rows(lines(spark, data_dir))).write.saveAsTable(table)
    return spark.table(table)


def replace_report_date(spark, data_dir, dia=DEFAULT_REPLACE_DATE):
    table = f"{run_database(spark)}.panel_by_date"
    maintenance.save_by_date(panel(spark, data_dir), table, "data", ["coduf", "codmun"])
    return maintenance.replace_report_date_partition(spark, table, lines(spark, data_dir), dia).select(*PANEL_COLUMNS)


# Topic messages read as a batch.


def topic_read_decode(spark, data_dir):
    return topic_jobs.decode_deaths_cards(topic(spark, data_dir))


# Models over the panel and the topic.


def new_case_forecast(spark, data_dir):
    from boletim.operators.forecast import new_case_forecast as forecast

    return forecast(panel(spark, data_dir))


def reporting_anomaly_flags(spark, data_dir):
    from boletim.operators.anomalies import reporting_anomaly_flags as flags

    return flags(panel(spark, data_dir))


def reproduction_number_estimate(spark, data_dir):
    from boletim.operators.transmission import reproduction_number_estimate as estimate

    return estimate(panel(spark, data_dir))


def curve_clustering_states(spark, data_dir):
    from boletim.operators.clustering import curve_clustering_states as cluster

    return cluster(panel(spark, data_dir))


def nowcast_late_reports(spark, data_dir):
    from boletim.operators.nowcast import nowcast_late_reports as nowcast

    return nowcast(topic(spark, data_dir))
