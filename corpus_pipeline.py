"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) with the documents that the stage
before it kept, and the folder of the raw tables, and returns a DataFrame.
``run`` writes every stage's result as Parquet in the shared work folder and
reads it back for the next one, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starweave.llm.exact_dedup import exact_duplicates
from starweave.llm.mixing import stepped_schedules, training_documents
from starweave.llm.packing import packed_pieces
from starweave.llm.similar_documents import similar_documents
from starweave.llm.tables import table
from starweave.llm.toxicity import without_toxic
from starweave.session import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.5 for toxicity."""
    return without_toxic(spark, docs, folder)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of equal texts."""
    stay = exact_duplicates(docs).where("kept").select("doc_id")
    return docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every class of similar texts."""
    stay = similar_documents(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(stay, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, taken or repeated until each source meets its target."""
    return training_documents(docs, stepped_schedules(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the last one's rows."""
    target = job_dir(spark, "corpus", uuid.uuid4().hex)
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/stage{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
