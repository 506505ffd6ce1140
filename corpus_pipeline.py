"""Prepares a table of documents for language-model training.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark items go, personal data is redacted, and the rest is
tokenized. Each stage is a function of (spark, docs, folder); what it returns is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.llm.bpe import tokenize_documents
from pricelens.llm.decontamination import drop_contaminated
from pricelens.llm.near_copies import keep_one_of_each
from pricelens.llm.personal_data import redact_documents
from pricelens.llm.toxicity import drop_toxic
from pricelens.plans.locations import new_run_folder
from pricelens.sources.tables import read_table

STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_documents),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; every stage's table is kept in the run's folder."""
    out = new_run_folder(spark, folder, "corpus_pipeline")
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
