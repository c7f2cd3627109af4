"""From raw documents to training batches, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage as Parquet in the
cluster's shared folder and reads it again, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridledger.llm.jaccard_join import keep_first_of_near_duplicates
from gridledger.llm.mixing import mix_documents
from gridledger.llm.packing import pack_documents
from gridledger.llm.pii import replace_in_documents
from gridledger.llm.tables import read
from gridledger.llm.toxicity import drop_toxic
from gridledger.session import run_dir

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of near duplicates", keep_first_of_near_duplicates),
    ("replace personal data", replace_in_documents),
    ("mix sources to target weights", mix_documents),
    ("pack into batches", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed batches."""
    docs = read(spark, data_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
