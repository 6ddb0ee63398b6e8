"""Load validation: repeats, conflicting versions, column profiles, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.functions.dates import epi_week, parse_report_date
from boletim.functions.text import normalize_name, normalize_name_udf
from boletim.operators.levels import drop_header_rows, is_municipal
from boletim.schema import PANEL_COLUMNS, STRING_COLUMNS, TYPED_PANEL_FIELDS

PLACE = ["coduf", "codmun"]
PLACE_DAY = ["coduf", "codmun", "data"]


def dedupe_panel(panel: DataFrame) -> DataFrame:
    """One row per distinct row over all 17 columns, NULL equal to NULL."""
    return panel.select(*PANEL_COLUMNS).distinct()


def duplicate_key_report(panel: DataFrame) -> DataFrame:
    """Place-days held by two or more rows: row count, distinct versions, conflict flag.

    Rows are first collapsed to distinct versions with their multiplicity,
    then summed per key, so both steps combine map-side.
    """
    versions = drop_header_rows(panel).groupBy(*PANEL_COLUMNS).agg(F.count("*").alias("n"))
    per_key = versions.groupBy(*PLACE_DAY).agg(
        F.sum("n").alias("linhas"), F.count("*").alias("versoes")
    )
    return per_key.where(F.col("linhas") >= 2).select(
        *PLACE_DAY, "linhas", "versoes", (F.col("versoes") > 1).alias("conflito")
    )


def panel_quality_profile(panel: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings, negatives, zeros and exact distinct values.

    The table is unpivoted to (column, value) pairs, collapsed to distinct
    pairs with counts, then summed per column: two aggregations that both
    combine map-side, however few distinct values a column has.
    """
    cells = []
    for c in PANEL_COLUMNS:
        v = F.col(c)
        is_string = c in STRING_COLUMNS
        cells.append(
            F.struct(
                F.lit(c).alias("coluna"),
                v.cast("string").alias("valor"),
                (v == F.lit("")).alias("vazio") if is_string else F.lit(False).alias("vazio"),
                (v < 0).alias("negativo") if not is_string else F.lit(False).alias("negativo"),
                (v == 0).alias("zero") if not is_string else F.lit(False).alias("zero"),
            )
        )
    long = panel.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    # A value without rows for each column keeps the columns of an empty table.
    spark = panel.sparkSession
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in PANEL_COLUMNS])).alias("coluna"))
    no, none = F.lit(False), F.lit(None).cast("string")
    seeds = names.select("coluna", none.alias("valor"), no.alias("vazio"), no.alias("negativo"), no.alias("zero"), F.lit(0).alias("n"))
    long = long.withColumn("n", F.lit(1)).unionByName(seeds)
    per_value = long.groupBy("coluna", "valor").agg(
        F.sum("n").alias("n"),
        F.max(F.coalesce(F.col("vazio"), F.lit(False))).alias("vazio"),
        F.max(F.coalesce(F.col("negativo"), F.lit(False))).alias("negativo"),
        F.max(F.coalesce(F.col("zero"), F.lit(False))).alias("zero"),
    )
    return per_value.groupBy("coluna").agg(
        F.sum("n").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).alias("nulos"),
        F.coalesce(F.sum(F.when(F.col("vazio"), F.col("n"))), F.lit(0)).alias("vazios"),
        F.coalesce(F.sum(F.when(F.col("negativo"), F.col("n"))), F.lit(0)).alias("negativos"),
        F.coalesce(F.sum(F.when(F.col("zero"), F.col("n"))), F.lit(0)).alias("zeros"),
        F.count("valor").alias("distintos"),
    )


def population_consistency_check(panel: DataFrame) -> DataFrame:
    """Places whose population is missing, zero or changes between report dates."""
    pop = F.col("populacaoTCU2019")
    per_place = drop_header_rows(panel).groupBy(*PLACE).agg(
        F.count("*").alias("linhas"),
        F.count(F.when(pop.isNull(), 1)).alias("nulos"),
        F.count(F.when(pop == 0, 1)).alias("zeros"),
        F.count_distinct(pop).alias("valores"),
        F.min(pop).alias("minimo"),
        F.max(pop).alias("maximo"),
    )
    return per_place.where((F.col("nulos") > 0) | (F.col("zeros") > 0) | (F.col("valores") > 1))


def place_name_conflicts(panel: DataFrame) -> DataFrame:
    """Municipality codes seen under several exact spellings or several states."""
    per_code = panel.where(is_municipal()).groupBy("codmun").agg(
        F.count_distinct("municipio").alias("grafias"),
        F.count_distinct("coduf").alias("ufs"),
        F.count("*").alias("linhas"),
    )
    return per_code.where((F.col("grafias") > 1) | (F.col("ufs") > 1))


def municipality_name_lookup(panel: DataFrame, nome: str) -> DataFrame:
    """Municipalities whose name matches ``nome`` ignoring case, accents,
    Unicode form and extra white space.

    Names are normalised once per distinct spelling, not per row; the
    reported spelling of a code is its most frequent one, ties to the
    smallest in binary order.
    """
    spelled = panel.where(is_municipal()).groupBy("codmun", "municipio", "coduf", "estado").agg(F.count("*").alias("n"))
    names = spelled.groupBy("codmun", "municipio").agg(
        F.sum("n").alias("n"), F.collect_set(F.struct("coduf", "estado")).alias("places")
    )
    names = names.withColumn("hit", normalize_name_udf("municipio") == F.lit(normalize_name(nome)))
    # Most rows first, then the smallest spelling: the least (-rows, spelling).
    codes = names.groupBy("codmun").agg(
        F.min(F.struct(F.negative("n").alias("neg_n"), F.col("municipio")))["municipio"].alias("municipio"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("hit"), F.col("places"))))).alias("places"),
    )
    found = codes.select("codmun", "municipio", F.explode("places").alias("p"))
    return found.select("codmun", "p.coduf", "p.estado", "municipio")


def validate_panel_schema(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The expected typed columns against the table's, matched by name ignoring case.

    Reads only the table's schema.  Extra table columns are allowed.
    """
    found = {f.name.lower(): f for f in table.schema.fields}
    rows = []
    for name, expected_type in TYPED_PANEL_FIELDS:
        field = found.get(name.lower())
        if field is None:
            rows.append((name, expected_type, None, None, "missing"))
            continue
        found_type = field.dataType.simpleString().lower()
        status = "ok" if found_type == expected_type else "type_mismatch"
        rows.append((name, expected_type, field.name, found_type, status))
    schema = T.StructType(
        [
            T.StructField("expected_column", T.StringType(), False),
            T.StructField("expected_type", T.StringType(), False),
            T.StructField("found_column", T.StringType(), True),
            T.StructField("found_type", T.StringType(), True),
            T.StructField("status", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


class SchemaMismatch(ValueError):
    """The panel table does not have the columns the reports expect."""


def conform_schema(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The table bound to the typed row schema, or :class:`SchemaMismatch`.

    Unlike ``DataFrame.to``, a missing column or a narrowing cast fails.
    """
    report = validate_panel_schema(spark, table)
    bad = [r for r in report.collect() if r["status"] != "ok"]
    if bad:
        detail = ", ".join(f"{r['expected_column']}: {r['status']}" for r in bad)
        raise SchemaMismatch(f"panel table does not match the report schema ({detail})")
    found = {f.name.lower(): f.name for f in table.schema.fields}
    keep = [found[name.lower()] for name, _ in TYPED_PANEL_FIELDS]
    extra = [f.name for f in table.schema.fields if f.name not in keep]
    return table.select(*keep, *extra)


def epi_week_consistency_check(panel: DataFrame) -> DataFrame:
    """Distinct rows whose epidemiological week disagrees with their report date."""
    rows = panel.where(F.col("semanaEpi").isNotNull()).distinct()
    rows = rows.withColumn("d", parse_report_date("data")).where(F.col("d").isNotNull())
    rows = rows.withColumn("semana_esperada", epi_week("d"))
    return rows.where(F.col("semanaEpi") != F.col("semana_esperada")).select(
        "coduf", "codmun", "data", "semanaEpi", "semana_esperada"
    )

