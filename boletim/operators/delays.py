"""How many days deaths trail cases in each state, and the lethality once that is allowed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.levels import is_state, with_report_date

LONGEST_DELAY, WEEK = 42, 7


def weekly_sums(panel: DataFrame) -> DataFrame:
    """(coduf, day, first, casos, obitos): new cases and deaths of the seven days ending on each
    calendar day from a state's first report to its last; days without a report count as zero."""
    rows = with_report_date(panel.where(is_state()).distinct()).withColumn("day", F.unix_date("d"))
    daily = rows.groupBy("coduf", "day").agg(F.sum("casosNovos").alias("c"), F.sum("obitosNovos").alias("o"))
    spans = daily.groupBy("coduf").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("coduf", "first", F.explode(F.sequence("first", "last")).alias("day"))
    week = Window.partitionBy("coduf").orderBy("day").rangeBetween(1 - WEEK, 0)
    filled = calendar.join(daily, ["coduf", "day"], "left").fillna(0, ["c", "o"])
    return filled.select(
        "coduf", "day", "first", F.sum("c").over(week).alias("casos"), F.sum("o").over(week).alias("obitos")
    )


def _spread(n: str, total: str, squares: str) -> Column:
    """n times the sum of squares less the square of the sum: exactly zero for constant values."""
    return F.col(n).cast("decimal(9,0)") * F.col(squares) - F.col(total) * F.col(total)


def delay_adjusted_lethality(panel: DataFrame) -> DataFrame:
    """Per state, the delay at which weekly deaths follow weekly cases most closely.

    Every delay up to 42 days is scored by its correlation over the same days; of equal ones the
    shortest counts.  States whose cases or deaths never change are left out.
    """
    sums = weekly_sums(panel)
    later = sums.where(F.col("day") >= F.col("first") + LONGEST_DELAY + WEEK - 1)
    later = later.select("coduf", F.col("obitos").alias("o"), F.col("casos").alias("now"), "day",
                         F.explode(F.sequence(F.lit(0), F.lit(LONGEST_DELAY))).alias("atraso"))
    earlier = sums.select("coduf", (F.col("day")).alias("case_day"), F.col("casos").alias("c"))
    pairs = later.withColumn("case_day", F.col("day") - F.col("atraso")).join(earlier, ["coduf", "case_day"])
    whole = "decimal(18,0)"
    product = lambda a, b: F.sum(F.col(a).cast("decimal(14,0)") * F.col(b).cast("decimal(14,0)")).cast("decimal(28,0)")
    scored = pairs.groupBy("coduf", "atraso").agg(
        F.count("*").alias("n"),
        F.sum("c").cast(whole).alias("sc"),
        F.sum("o").cast(whole).alias("so"),
        F.sum("now").alias("cases_now"),
        product("c", "c").alias("scc"),
        product("o", "o").alias("soo"),
        product("c", "o").alias("sco"),
    )
    cases, deaths = _spread("n", "sc", "scc"), _spread("n", "so", "soo")
    together = F.col("n").cast("decimal(9,0)") * F.col("sco") - F.col("sc") * F.col("so")
    scored = scored.where((cases > 0) & (deaths > 0)).withColumn(
        "r", together.cast("double") / (F.sqrt(cases.cast("double")) * F.sqrt(deaths.cast("double")))
    )
    best = scored.groupBy("coduf").agg(F.max(F.struct("r", (-F.col("atraso")).alias("short"), "so", "sc", "cases_now")).alias("b"))
    per_hundred = lambda cases: F.when(cases > 0, 100.0 * F.col("b.so").cast("double") / cases.cast("double"))
    return best.select(
        "coduf",
        (-F.col("b.short")).alias("atraso"),
        F.col("b.r").alias("correlacao"),
        per_hundred(F.col("b.cases_now")).alias("letalidade"),
        per_hundred(F.col("b.sc")).alias("letalidade_ajustada"),
    )
