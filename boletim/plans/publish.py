"""The publishing run: national cards and the state report to every sink.

The national cards are computed once and stored as a checkpoint, from which all three are
published, so the panel is scanned once.  Every write counts its own rows as they
pass, and publishing fails if a card went out incomplete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boletim.config import DEATHS_TOPIC, STATE_REPORT_CONSOLE_ROWS, state_root
from boletim.operators.quality import conform_schema
from boletim.operators.snapshots import national_snapshot
from boletim.plans.ingest import ingest_panel_files
from boletim.plans.maintenance import latest_stored_date
from boletim.plans.reports import (
    card_columns,
    cases_card,
    deaths_card,
    deaths_card_messages,
    recovery_card,
    state_report,
    state_report_display,
)
from boletim.sinks.files import show, write_parquet
from boletim.sinks.tables import create_database, describe_table, in_partitions, save_table
from boletim.sinks.topics import publish
from boletim.sources.panel import read_panel_table
from boletim.sources.topics import read_topic_dump


@dataclass
class PublishTargets:
    """Where the publishing run writes.

    ``recovery_table`` receives the recovery card, ``cases_folder`` the cases
    card (one subfolder per report date), and the deaths card goes to
    ``deaths_topic`` on ``brokers`` or, without brokers, to ``topic_folder``.
    """

    recovery_table: str = "covid.Recup"
    cases_folder: str | None = None
    deaths_topic: str = DEATHS_TOPIC
    brokers: str | None = None
    topic_folder: str | None = None


def publish_national_cards(
    spark: SparkSession, panel: DataFrame, as_of: str, targets: PublishTargets,
    console: bool = True,
) -> DataFrame:
    """Build the three national cards for ``as_of`` and publish them.

    Fails before any write when a card has no target, or with :class:`SchemaMismatch` when the
    panel lacks a column of the report schema.  Returns the combined card frame.
    """
    if not targets.cases_folder or not (targets.brokers or targets.topic_folder):
        raise ValueError("the cases card needs a folder, the deaths card brokers or a folder")
    state_root(spark)
    cards = card_columns(national_snapshot(conform_schema(spark, panel), as_of)).checkpoint()
    database, _, _ = targets.recovery_table.rpartition(".")
    if database:
        create_database(spark, database)
    writes = [
        (recovery_card(cards), lambda rows: save_table(rows, targets.recovery_table, single_file=True)),
        (cases_card(cards), lambda rows: write_parquet(rows, f"{targets.cases_folder}/{as_of}", single_file=True)),
        (
            deaths_card_messages(cards),
            lambda rows: publish(rows, targets.deaths_topic, servers=targets.brokers, folder=targets.topic_folder),
        ),
    ]
    if console:
        for card in (recovery_card(cards), cases_card(cards), deaths_card(cards)):
            show(card)
    expected = cards.count()
    for rows, write in writes:
        if (written := counted_write(rows, write)) != expected:
            raise RuntimeError(f"{written} rows were published of {expected} cards")
    return cards


def counted_write(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write rows and return how many went by, counted during the write itself."""
    seen = Observation()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def publish_messages(values: DataFrame, topic: str, folder: str) -> DataFrame:
    """Publish each ``value`` as a keyless message to a new topic folder; returns the values it then holds."""
    publish(values, topic, folder=folder)
    return read_topic_dump(values.sparkSession, folder).select(F.col("value").cast("string").alias("value"))


def publish_latest_cards(spark: SparkSession, table: str, targets: PublishTargets, console: bool = True) -> DataFrame:
    """Publish the cards of the latest date in a date-partitioned panel table.

    The catalog's partitions give the date, and only that date's files are read.
    """
    latest = latest_stored_date(spark, table)
    if latest is None:
        raise ValueError(f"{table} holds no report date")
    (key,) = describe_table(spark, table)["partition_columns"]
    return publish_national_cards(spark, in_partitions(spark.table(table), key, [latest]), latest, targets, console)


def print_state_report(panel: DataFrame, as_of: str,
                       rows: int = STATE_REPORT_CONSOLE_ROWS) -> DataFrame:
    """Print the first rows of the sorted state report; return the full sorted report.

    Fails with :class:`SchemaMismatch` when the panel does not match the
    report schema.
    """
    panel = conform_schema(panel.sparkSession, panel)
    report = state_report(panel, as_of)
    show(state_report_display(report), rows)
    return report


def load_and_report(
    spark: SparkSession, lines: DataFrame, as_of: str, table: str, targets: PublishTargets
) -> DataFrame:
    """The whole daily run: load the extract lines, then publish both reports from the stored table."""
    ingest_panel_files(spark, lines, table)
    panel = read_panel_table(spark, table)
    publish_national_cards(spark, panel, as_of, targets)
    return print_state_report(panel, as_of)
