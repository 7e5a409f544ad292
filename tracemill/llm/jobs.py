"""Ready-to-run jobs over a folder of tables (documents, labels, benchmark).

Each takes (spark, tables_dir), runs one operation over the whole table and
returns one digest row per document.
"""

from __future__ import annotations

import hashlib
import math
import os
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tracemill.llm import katz
from tracemill.llm.decontamination import find_leaks
from tracemill.llm.importance import resample
from tracemill.llm.jaccard import link_documents
from tracemill.llm.lexical_search import rank_documents
from tracemill.llm.mixing import plan_mix
from tracemill.llm.neighbours import in_pieces, with_following_text
from tracemill.llm.personal_data import KINDS, personal_data, train
from tracemill.llm.repeats import remove_repeats
from tracemill.llm.term_fingerprints import fingerprint_texts, learn_band, likeness
from tracemill.llm.token_files import read_token_files, write_token_files
from tracemill.llm.toxicity import learn_lexicon, toxicity
from tracemill.llm.workspace import Workspace

TOXIC_FROM = 0.7


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _part_of(column: str, parts: int) -> Column:
    """A fixed pseudo-random part number of each id, to hold out rows by."""
    return F.crc32(F.col(column).cast("string")) % parts


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    plan = plan_mix(_documents(spark, tables_dir))
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).cast("long").alias("taken"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from the labels outside the held-out third."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_part_of("doc_id", 3) != 1)
    scored = docs.select("doc_id", toxicity(F.col("text"), learn_lexicon(docs, labels)).alias("score"))
    return scored.select("doc_id", (_part_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents to token files and gives each one's place and checksum as read back."""
    folder = Workspace(spark, "tokens").path
    write_token_files(_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return link_documents(_documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each text under a backoff model and under add-one word counts, with a seventh held out."""
    docs, work = _documents(spark, tables_dir), Workspace(spark, "language-model")
    model = katz.learn(docs.where(_part_of("doc_id", 7) != 2), work)
    base = F.col("count_score") - F.col("n_tokens") * math.log10(model.tokens + model.distinct + 1)
    return katz.score(docs, model, work).select(
        "doc_id", (_part_of("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def sampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Half of all documents, sampled towards those labelled as of good quality."""
    good = spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality = 1")
    return resample(_documents(spark, tables_dir), good)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text and of the same text with its last third replaced, and how alike they are.

    The replacement is the start of the next document in descending doc_id. The
    likeness to that document's own fingerprint shows what unrelated texts get.
    """
    docs = _documents(spark, tables_dir)
    band = spark.sparkContext.broadcast(learn_band(docs))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches):
            ids, texts, following = (batch.column(k).to_pylist() for k in range(3))
            edited = [t[: len(t) - len(t) // 3] + f[: len(t) // 3] for t, f in zip(texts, following)]
            own, new, after = (fingerprint_texts(pa.array(x, pa.string()), band.value) for x in (texts, edited, following))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()), "edited_sha256": [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                "fingerprint": own, "edited_fingerprint": new, "near_edited": [likeness(a, b) for a, b in zip(own, new)], "near_next": [likeness(a, b) for a, b in zip(own, after)],
            })

    return with_following_text(docs).mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each text: counts and a checksum of the pattern matches, and all spans.

    ``model_spans`` lists those among them that only the model finds.
    """
    docs = _documents(spark, tables_dir)
    found = docs.select("doc_id", personal_data(F.col("text"), train(docs)).alias("found"))
    exact = F.filter("found", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind))
    counts = [of_kind(kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed("found").alias("spans"), listed(F.filter("found", lambda s: ~s["by_pattern"])).alias("model_spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat elsewhere, and a checksum of the rest."""
    kept = remove_repeats(_documents(spark, tables_dir))
    removed = F.aggregate("repeated", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return kept.select(
        "doc_id", "n_bytes", F.coalesce(removed, F.lit(0)).alias("n_removed"), F.coalesce(F.array_size("repeated"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return rank_documents(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
