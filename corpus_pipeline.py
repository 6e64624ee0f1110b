"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``.  ``folder`` holds the tables that the stages look things
up in.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.llm.benchmarks import drop_documents_with_leaks
from tablework.llm.mixing import add_rates
from tablework.llm.near_duplicates import keep_one_of_each_component
from tablework.llm.quality import keep_good_documents
from tablework.llm.secrets import drop_documents_with_secrets
from tablework.llm.storage import written
from tablework.sources.tables import read_table

STAGES = [
    ("quality", keep_good_documents),
    ("near-duplicates", keep_one_of_each_component),
    ("benchmark-leaks", drop_documents_with_leaks),
    ("secrets", drop_documents_with_secrets),
    ("mixing", add_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return docs
