"""Small extract files written out in the tests.

All rows are made up for the tests: invented places and counts that
exercise repeated headers, zero and NULL population, a negative correction,
a NULL state code, a sort tie, non-ASCII text, malformed ints, a nameless
row that still has a municipality code, and a day after the report date.
"""

from __future__ import annotations

from boletim.schema import EXTRACT_LINE_SCHEMA

HEADER = (
    "regiao;estado;municipio;coduf;codmun;codRegiaoSaude;nomeRegiaoSaude;data;semanaEpi;"
    "populacaoTCU2019;casosAcumulado;casosNovos;obitosAcumulado;obitosNovos;Recuperadosnovos;"
    "emAcompanhamentoNovos;interior_metropolitana"
)

PART1 = [
    HEADER,
    "Brasil;;;76;;;;2022-08-06;31;1000000;49900;80;1230;2;47000;1670;",
    "Norte;AA;;11;;;;2022-08-06;31;300000;11960;30;299;0;;;",
]

PART2 = [
    HEADER,
    "Brasil;;;76;;;;2022-08-07;32;1000000;50000;100;1234;4;47100;1666;",
    "Sul;CC;;42;;;;2022-08-07;32;0;10;-2;0;0;;;",
    "Sul;BB;;41;;;;2022-08-07;32;700000;37990;62;934;3;;;",
    "Norte;AA;;11;;;;2022-08-07;32;300000;12000;40;300;1;;;",
    "Centro-Oeste;DD;;;;;;2022-08-07;32;;0;0;0;0;;;",
    "Norte;AA;São Exemplo;11;110001;11001;Vale;2022-08-07;32;20000;900.0;x;20;0;;;1",
    "Norte;AA;;11;110000;;;2022-08-07;32;;7;0;0;0;;;",
    "Brasil;;;76;;;;2022-08-08;32;1000000;50150;150;1240;6;47300;1610;",
]

FILES = {
    "HIST_PAINEL_COVIDBR_2022_Parte1_20220808.csv": PART1,
    "HIST_PAINEL_COVIDBR_2022_Parte2_20220808.csv": PART2,
}


def lines_frame(spark, files=None):
    """(file_name, line_no, line) rows of the given files."""
    rows = []
    for name, lines in (files or FILES).items():
        rows.extend((name, i + 1, text) for i, text in enumerate(lines))
    return spark.createDataFrame(rows, EXTRACT_LINE_SCHEMA)


def write_files(folder, files=None, line_end="\n"):
    """Write the files as text into a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in (files or FILES).items():
        (folder / name).write_text("".join(line + line_end for line in lines), encoding="utf-8")
