"""The corpus pipeline: five stages that turn raw documents into clean, tokenised ones.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run`` writes every
stage's result as Parquet and hands it, read again, to the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.decontamination import benchmark_hits
from boletim.llm.language_id import UNKNOWN, document_models, language_of
from boletim.llm.near_dedup import near_duplicates
from boletim.llm.personal_data import personal_data_in, train_tagger
from boletim.llm.pieces import encoded, read_model


def spare_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the documents has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters, which have no language.

    The others stay, also where no row names a language to learn from.
    """
    models = document_models(docs)
    if not models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(models, "text")["lang_pred"] != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by doc_id and text together: of rows that repeat both one stays, and
    different texts under one doc_id are judged each by itself.
    """
    row = spare_name(docs, "row")
    named = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    found = near_duplicates(named.select(F.col(row).alias("doc_id"), "text"))
    gone = found.where("not kept").select(F.col("doc_id").alias(row)).distinct()
    # The join finds the rows dealt by their name already, so texts move once.
    return named.dropDuplicates([row]).join(gone, row, "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).where("contaminated")
    hits = hits.select(F.struct("doc_id", "text_key").alias("hit")).distinct().alias("hits")
    this = F.struct("docs.doc_id", F.xxhash64("docs.text").alias("text_key"))
    return docs.alias("docs").join(hits, this == F.col("hits.hit"), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", personal_data_in(train_tagger(docs), "text", mask=True))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's piece ids as ``tokens``."""
    return docs.withColumn("tokens", encoded(read_model(), as_ids=True)("text"))


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("piece encoding", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Results between stages go to a new folder under ``spark.checkpoint.dir``.
    """
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
