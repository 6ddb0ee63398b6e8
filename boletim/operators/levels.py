"""Row filters for the three geographic levels of the panel.

The panel mixes national, state and municipal rows.  Their counts arrive
precomputed, so every job picks one level before it sums anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.config import HEADER_MARK, NATIONAL_CODE, NATIONAL_LABEL
from boletim.functions.dates import parse_report_date


def not_header() -> Column:
    """Rows that are not header lines loaded as data (a NULL region is dropped too)."""
    return F.col("regiao").isNotNull() & (F.col("regiao") != F.lit(HEADER_MARK))


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Remove header lines wherever they occur; rows with an empty region stay."""
    return df.where(not_header())


def is_national(label: str = NATIONAL_LABEL) -> Column:
    return F.col("regiao") == F.lit(label)


def is_above_municipality() -> Column:
    """State rows and the national row: no municipality code."""
    return F.col("codmun").isNull()


def is_state() -> Column:
    """State rows only: no municipality code and a state code other than the nation's."""
    return (
        F.col("codmun").isNull()
        & F.col("coduf").isNotNull()
        & (F.col("coduf") != F.lit(NATIONAL_CODE))
    )


def is_municipal() -> Column:
    """Municipality rows; rows of cases not yet assigned to a municipality have no name."""
    return F.col("codmun").isNotNull() & (F.col("municipio") != F.lit(""))


def national_rows(df: DataFrame, label: str = NATIONAL_LABEL) -> DataFrame:
    return df.where(is_national(label))


def state_rows(df: DataFrame) -> DataFrame:
    return df.where(is_state())


def municipal_rows(df: DataFrame) -> DataFrame:
    return df.where(is_municipal())


def on_date(df: DataFrame, as_of: str) -> DataFrame:
    """Rows of one report date, compared as text; an absent date gives no rows."""
    return df.where(F.col("data") == F.lit(as_of))


def with_report_date(df: DataFrame, name: str = "d") -> DataFrame:
    """Add the report date as a DATE and drop rows whose text is not a valid date."""
    return df.withColumn(name, parse_report_date("data")).where(F.col(name).isNotNull())
