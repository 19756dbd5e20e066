"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on all that the one before it kept.  Between
stages the documents are written as Parquet and read again.  The first stage numbers the rows;
up to the mixing, stages know documents by this number, as a doc_id may be null or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm.common import stored
from acctflow.llm.line_dedup import remove_repeated_lines
from acctflow.llm.mixing import mix_sources, training_rows
from acctflow.llm.packing import pack_documents
from acctflow.llm.quality import judge
from acctflow.llm.simhash import near_duplicates


#: The column that holds a row's number.
ROW = "row_number"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")
    kept = judge(docs, ROW, "text", "lang", "source").where("kept").select(ROW)
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; every document stays."""
    cut = remove_repeated_lines(docs, ROW, "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates(docs, ROW, "text", shingle=3, max_bits=2)
    return docs.join(groups.where(F.col(ROW) == F.col("component_id")).select(ROW), ROW, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order; a source may repeat them or leave some out to meet its weight."""
    return training_rows(docs, mix_sources(docs, ROW, "text", "source"), ROW).drop(ROW)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4,096."""
    return pack_documents(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
