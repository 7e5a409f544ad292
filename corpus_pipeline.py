"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; run()
writes it as Parquet and reads it again as the next stage's docs. All stages
but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tracemill.llm.decontamination import remove_leaks
from tracemill.llm.jaccard import drop_near_duplicates
from tracemill.llm.jobs import TOXIC_FROM
from tracemill.llm.mixing import mix_documents
from tracemill.llm.token_files import read_token_files, write_token_files
from tracemill.llm.toxicity import learn_lexicon, toxicity
from tracemill.llm.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC_FROM; the lexicon is learned from the labels."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), lexicon) < TOXIC_FROM)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources; a document that it takes twice appears twice."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the mix, and each document's place, length and checksum as read back."""
    folder = Workspace(spark, "tokens").path
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("mixing sources", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to documents and returns what the last one returns."""
    work, docs = Workspace(spark, "pipeline"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, tables_dir), str(k))
    return docs
