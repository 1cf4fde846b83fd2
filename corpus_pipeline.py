"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

``run(spark, folder)`` applies ``STAGES`` in order to ``<folder>/documents.parquet``.
Every stage but the last returns the columns of ``documents``.  Its result must be
written before the next stage starts from it, as ``run`` does: a stage deletes the
intermediate tables of the stage before.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from heliomet.llm.exact_dedup import drop_exact_duplicates
from heliomet.llm.mixing import mixed
from heliomet.llm.near_dedup import drop_near_duplicates
from heliomet.llm.pieces import encode_pieces
from heliomet.llm.quality import drop_low_quality
from heliomet.session import fresh_folder, remove_staged, staged_folders

_staged_by_last_stage: tuple[str, ...] = ()


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Let a stage free the disk space that the one before it needed."""

    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        global _staged_by_last_stage
        remove_staged(spark, _staged_by_last_stage)
        before = staged_folders()
        result = work(spark, docs, folder)
        _staged_by_last_stage = tuple(set(staged_folders()) - set(before))
        return result

    return run_stage


@stage
def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; ``labels`` set the cutoffs."""
    return drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


@stage
def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


@stage
def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


@stage
def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that the sources reach their target weights."""
    return mixed(docs)


@stage
def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in ``TOKENIZER_DIR``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model_file, keep=["doc_id", "source"]).select("document.*", "token_ids")


STAGES = [
    ("quality rules", quality),
    ("exact de-duplication", exact_copies),
    ("near de-duplication", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, work in STAGES[:-1]:
        target = fresh_folder(spark, name.replace(" ", "-"))
        work(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
    return STAGES[-1][1](spark, docs, folder)
