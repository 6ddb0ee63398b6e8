"""Column names and types of the panel and of the frames derived from it.

The publisher of the extracts and the consumers of the reports both rely on
these names, so they keep their original spelling.
"""

from pyspark.sql import types as T

# The 17 fields of an extract line, in file order.
PANEL_COLUMNS = [
    "regiao",
    "estado",
    "municipio",
    "coduf",
    "codmun",
    "codRegiaoSaude",
    "nomeRegiaoSaude",
    "data",
    "semanaEpi",
    "populacaoTCU2019",
    "casosAcumulado",
    "casosNovos",
    "obitosAcumulado",
    "obitosNovos",
    "Recuperadosnovos",
    "emAcompanhamentoNovos",
    "interior_metropolitana",
]

STRING_COLUMNS = ["regiao", "estado", "municipio", "nomeRegiaoSaude", "data"]
INT_COLUMNS = [c for c in PANEL_COLUMNS if c not in STRING_COLUMNS]

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType() if c in STRING_COLUMNS else T.IntegerType(), True)
        for c in PANEL_COLUMNS
    ]
)

# Main table layout: the partition column moves last so that positional
# inserts line up with the table definition.
STORED_COLUMNS = [c for c in PANEL_COLUMNS if c != "coduf"] + ["coduf"]
BY_MUNICIPALITY_COLUMNS = [c for c in PANEL_COLUMNS if c != "codmun"] + ["codmun"]

# The ten columns of the national snapshot.
NATIONAL_COLUMNS = [
    "regiao",
    "data",
    "semanaEpi",
    "populacaoTCU2019",
    "casosAcumulado",
    "casosNovos",
    "obitosAcumulado",
    "obitosNovos",
    "Recuperadosnovos",
    "emAcompanhamentoNovos",
]

# The nine columns of the state snapshot.
STATE_COLUMNS = [
    "regiao",
    "estado",
    "data",
    "semanaEpi",
    "populacaoTCU2019",
    "casosAcumulado",
    "casosNovos",
    "obitosAcumulado",
    "obitosNovos",
]

# Typed row schema the report jobs expect, matched by name ignoring case;
# the state code is not part of it and the flag is spelled with a capital I.
TYPED_PANEL_FIELDS = [
    ("regiao", "string"),
    ("estado", "string"),
    ("municipio", "string"),
    ("codmun", "int"),
    ("codRegiaoSaude", "int"),
    ("nomeRegiaoSaude", "string"),
    ("data", "string"),
    ("semanaEpi", "int"),
    ("populacaoTCU2019", "int"),
    ("casosAcumulado", "int"),
    ("casosNovos", "int"),
    ("obitosAcumulado", "int"),
    ("obitosNovos", "int"),
    ("Recuperadosnovos", "int"),
    ("emAcompanhamentoNovos", "int"),
    ("Interior_metropolitana", "int"),
]

# Envelope of a message topic as a batch or stream reader returns it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)
