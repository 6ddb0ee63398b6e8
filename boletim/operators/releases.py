"""Extract releases: revisions between releases and merging a release into the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.schema import PANEL_COLUMNS

KEY = ["coduf", "codmun", "data"]
VERSION_COUNTS = ["casosAcumulado", "casosNovos", "obitosAcumulado", "obitosNovos"]


def newest_per_key(rows: DataFrame) -> DataFrame:
    """The newest line per place-day: latest release, then file name, then line number.

    Keeps the panel columns that ``rows`` has.  An aggregate rather than a window, so versions
    combine map-side.
    """
    order = F.struct("release", "file_name", "line_no")
    columns = [c for c in PANEL_COLUMNS if c in rows.columns]
    best = rows.groupBy(*KEY).agg(F.max_by(F.struct(*[c for c in columns if c not in KEY]), order).alias("row"))
    return best.select(*[c if c in KEY else f"row.{c}" for c in columns])


def merge_winners(table: DataFrame, winners: DataFrame) -> DataFrame:
    """The table with every place-day of ``winners``, one row each, replaced by that row.

    Table rows of other keys stay unchanged, repeats included.  Rows are dealt out once, by ranges of
    the key, and leave sorted by it, ready to be written in partitions by state code.
    """
    old, new = table.select(*PANEL_COLUMNS, F.lit(False).alias("_new")), winners.select(*PANEL_COLUMNS, F.lit(True).alias("_new"))
    rows = old.unionByName(new).repartitionByRange(*KEY)
    rows = rows.withColumn("_replaced", F.max("_new").over(Window.partitionBy(*KEY)))
    return rows.where("_new or not _replaced").select(*PANEL_COLUMNS).sortWithinPartitions(*KEY)


def release_revision_diff(rows: DataFrame) -> DataFrame:
    """Place-days whose cumulative counts changed between their two latest releases."""
    order = F.struct("file_name", "line_no")
    per_release = rows.groupBy(*KEY, "release").agg(
        F.max_by(F.struct("casosAcumulado", "obitosAcumulado"), order).alias("v")
    )
    w = Window.partitionBy(*KEY).orderBy(F.col("release").desc())
    ranked = per_release.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 2)
    pair = ranked.groupBy(*KEY).agg(
        F.max(F.when(F.col("rk") == 1, F.struct("release", "v"))).alias("new"),
        F.max(F.when(F.col("rk") == 2, F.struct("release", "v"))).alias("old"),
    )
    pair = pair.where(F.col("old").isNotNull())
    changed = ~F.col("old.v.casosAcumulado").eqNullSafe(F.col("new.v.casosAcumulado")) | ~F.col(
        "old.v.obitosAcumulado"
    ).eqNullSafe(F.col("new.v.obitosAcumulado"))
    return pair.where(changed).select(
        *KEY,
        F.col("old.release").alias("release_antiga"),
        F.col("new.release").alias("release_nova"),
        F.col("old.v.casosAcumulado").alias("casos_antigo"),
        F.col("new.v.casosAcumulado").alias("casos_novo"),
        F.col("old.v.obitosAcumulado").alias("obitos_antigo"),
        F.col("new.v.obitosAcumulado").alias("obitos_novo"),
    )


def panel_version_history(rows: DataFrame) -> DataFrame:
    """Every version of a place-day's counts, with the releases from and until which it held.

    Neighbouring releases with equal counts are one version; the current one has no end.  The
    rows valid at a release are the counts as they were known then.
    """
    per_release = rows.groupBy(*KEY, "release").agg(
        F.max_by(F.struct(*VERSION_COUNTS), F.struct("file_name", "line_no")).alias("v")
    )
    order = Window.partitionBy(*KEY).orderBy("release")
    versions = per_release.withColumn("_before", F.lag("v").over(order)).where(~F.col("v").eqNullSafe(F.col("_before")))
    return versions.select(
        *KEY,
        F.col("release").alias("valido_desde"),
        F.lead("release").over(order).alias("valido_ate"),
        "v.*",
    )


def newest_release_on(lines: DataFrame, dia: str) -> str | None:
    """The greatest release stamp among lines dated ``dia``, or None."""
    return lines.where(F.col("data") == F.lit(dia)).agg(F.max("release")).first()[0]
