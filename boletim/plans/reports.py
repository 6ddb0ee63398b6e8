"""National cards and the state report.

The national snapshot feeds three cards (recovery, cases, deaths); the state
report lists every row without a municipality code on the report date, the
national row included, sorted by region and state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.config import DEATHS_TOPIC
from boletim.functions.messages import field_type_ok, parse_once, to_json_value, typed_field
from boletim.functions.rates import incidence, lethality, mortality
from boletim.operators.levels import drop_header_rows, is_above_municipality, is_national
from boletim.operators.snapshots import latest_report_date, national_snapshot, region_order

# Column names of the combined national cards, and the card each belongs to.
RECOVERY_CARD = ["casos_recuperados", "em_acompanhamento"]
CASES_CARD = ["casos_acumulados", "casos_novos", "incidencia"]
DEATHS_CARD = ["obitos_acumulados", "obitos_novos", "letalidade", "mortalidade"]

# Display labels of the card columns, as the dashboards show them.
CARD_LABELS = {
    "casos_recuperados": "Casos Recuperados",
    "em_acompanhamento": "Em Acompanhamento",
    "casos_acumulados": "Casos Acumulados",
    "casos_novos": "Casos Novos",
    "incidencia": "Incidencia",
    "obitos_acumulados": "Obitos Acumulados",
    "obitos_novos": "Obitos Novos",
    "letalidade": "Letalidade",
    "mortalidade": "Mortalidade",
}

# Display labels of the state report columns.
STATE_REPORT_LABELS = {
    "regiao": "Região",
    "estado": "Estado",
    "casos_acumulados": "Casos Acumulados",
    "obitos_acumulados": "Obitos Acumulados",
    "mortalidade": "Mortalidade",
    "incidencia": "Incidencia",
    "atualizacao": "Atualização",
}


def card_exprs() -> list:
    """The nine card values of a national row."""
    return [
        F.col("Recuperadosnovos").alias("casos_recuperados"),
        F.col("emAcompanhamentoNovos").alias("em_acompanhamento"),
        F.col("casosAcumulado").alias("casos_acumulados"),
        F.col("casosNovos").alias("casos_novos"),
        incidence().alias("incidencia"),
        F.col("obitosAcumulado").alias("obitos_acumulados"),
        F.col("obitosNovos").alias("obitos_novos"),
        lethality().alias("letalidade"),
        mortality().alias("mortalidade"),
    ]


def card_columns(snapshot: DataFrame) -> DataFrame:
    """The nine card values of each national snapshot row."""
    return snapshot.select(*card_exprs())


def national_cards(panel: DataFrame, as_of: str) -> DataFrame:
    """All three national cards, one row per national row on the report date."""
    return card_columns(national_snapshot(panel, as_of))


def labelled(cards: DataFrame, columns: list[str], labels: dict[str, str]) -> DataFrame:
    """Select some columns under their display labels."""
    return cards.select(*[F.col(c).alias(labels[c]) for c in columns])


def recovery_card(cards: DataFrame) -> DataFrame:
    return labelled(cards, RECOVERY_CARD, CARD_LABELS)


def cases_card(cards: DataFrame) -> DataFrame:
    return labelled(cards, CASES_CARD, CARD_LABELS)


def deaths_card(cards: DataFrame) -> DataFrame:
    return labelled(cards, DEATHS_CARD, CARD_LABELS)


def deaths_card_messages(cards: DataFrame) -> DataFrame:
    """Each deaths card row as the compact JSON text published to the topic."""
    return cards.select(
        to_json_value(*[F.col(c).alias(CARD_LABELS[c]) for c in DEATHS_CARD]).alias("value")
    )


def missing_deaths_cards(panel: DataFrame, messages: DataFrame) -> DataFrame:
    """The deaths cards of all report dates that the topic does not hold yet, each once, as messages.

    A card is on the topic if a message has the same four values, whatever its spelling; numbers
    compare by value and an absent field is NULL.  Once the result is published, a further run gives
    nothing, and one that stopped half-way can be repeated.
    """
    cards = card_columns(panel.where(is_national())).select(*DEATHS_CARD).distinct()
    sent = messages.where(F.col("topic") == F.lit(DEATHS_TOPIC)).select(parse_once("value").alias("card"))
    sent = sent.where(F.col("card").isNotNull())
    for column in DEATHS_CARD:
        sent = sent.where(field_type_ok(F.col("card"), CARD_LABELS[column], "double"))
    sent = sent.select(*[typed_field(F.col("card"), CARD_LABELS[c], "double").alias(f"sent_{c}") for c in DEATHS_CARD])
    same = [F.col(c).cast("double").eqNullSafe(F.col(f"sent_{c}")) for c in DEATHS_CARD]
    return deaths_card_messages(cards.join(sent.distinct(), same, "left_anti"))


def latest_national_cards(panel: DataFrame) -> DataFrame:
    """The national cards on the panel's latest valid date, all levels considered.

    The date comes from a one-row aggregate joined on equality, so the plan
    stays lazy and the one-row side is broadcast.
    """
    latest = latest_report_date(panel)
    national = panel.where(is_national())
    joined = national.join(F.broadcast(latest), national["data"] == latest["report_date"])
    return joined.select("report_date", *card_exprs())


def state_report_rows(rows: DataFrame) -> DataFrame:
    """State report columns of rows without a municipality code."""
    return rows.select(
        "regiao",
        "estado",
        F.col("casosAcumulado").alias("casos_acumulados"),
        F.col("obitosAcumulado").alias("obitos_acumulados"),
        mortality().alias("mortalidade"),
        incidence().alias("incidencia"),
        F.col("data").alias("atualizacao"),
    )


def state_report(panel: DataFrame, as_of: str) -> DataFrame:
    """The state report for one date, sorted by region and state."""
    rows = panel.where(is_above_municipality() & (F.col("data") == F.lit(as_of)))
    return region_order(state_report_rows(rows))


def latest_state_report(panel: DataFrame) -> DataFrame:
    """The state report on the panel's latest valid date, all levels considered,
    sorted by region and state; the date is joined in as a broadcast one-row
    aggregate, like :func:`latest_national_cards`."""
    latest = latest_report_date(panel)
    rows = panel.where(is_above_municipality())
    joined = rows.join(F.broadcast(latest), rows["data"] == latest["report_date"])
    return region_order(state_report_rows(joined))


def state_report_history(panel: DataFrame) -> DataFrame:
    """The state report for every report date of the panel."""
    rows = drop_header_rows(panel).where(is_above_municipality())
    return state_report_rows(rows)


def state_report_display(report: DataFrame) -> DataFrame:
    """The state report under its display labels."""
    return labelled(report, list(STATE_REPORT_LABELS), STATE_REPORT_LABELS)


def state_report_messages(panel: DataFrame, as_of: str) -> DataFrame:
    """Each state report row as one compact JSON object keyed by the display labels."""
    report = state_report_rows(
        panel.where(is_above_municipality() & (F.col("data") == F.lit(as_of)))
    )
    return report.select(
        to_json_value(*[F.col(c).alias(label) for c, label in STATE_REPORT_LABELS.items()]).alias(
            "value"
        )
    )
