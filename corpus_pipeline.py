"""A text corpus made ready for training, stage by stage: poor texts go, of near-duplicates
one stays, texts with benchmark items go, secrets are blanked, and the rest is packed into
training windows.  Each stage is written and read again before the next one."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.decontaminate import without_items
from tablewright.llm.packing import pack
from tablewright.llm.quality import good_documents
from tablewright.llm.secrets import SecretForest, starter_findings, without_secrets
from tablewright.llm.simhash import one_of_each
from tablewright.session import checkpoint_dir
from tablewright.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_secrets(docs, SecretForest().fit(starter_findings()))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", blank_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's result is kept as Parquet in
    a new folder on the shared storage that holds the checkpoints."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
