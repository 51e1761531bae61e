"""From raw documents to tokens: filter, deduplicate, decontaminate, mask and encode a corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder of the tables.
``run`` writes every stage's result as Parquet in the session's shared checkpoint folder, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.byte_bpe import encode_texts
from loglens.llm.decontamination import drop_contaminated
from loglens.llm.ngram_join import keep_one_per_group
from loglens.llm.personal_data import mask_personal_data
from loglens.llm.queries import labelled_texts, rank_file
from loglens.llm.storage import stored
from loglens.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity
from loglens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the reviewed ones does not call toxic."""
    model = train_toxicity(labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all others."""
    return keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data and their length brought up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_texts(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", mask_people),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of ``tables_dir`` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
