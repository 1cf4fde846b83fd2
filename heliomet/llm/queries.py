"""Jobs ``(spark, folder) -> DataFrame`` that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomet.llm.exact_dedup import exact_duplicates
from heliomet.llm.fill_in_middle import fill_in_middle, restored
from heliomet.llm.language import identify_languages
from heliomet.llm.mixing import mix_sources
from heliomet.llm.near_dedup import near_duplicates
from heliomet.llm.pieces import encode_pieces
from heliomet.llm.quality import judge_quality
from heliomet.llm.repeats import remove_repeats
from heliomet.llm.token_counts import count_tokens
from heliomet.llm.token_files import read_documents, write_token_files
from heliomet.llm.url_filter import judge_urls
from heliomet.llm.warc import read_archives, write_archives
from heliomet.session import fresh_folder


# Host, beginning of the path, and what to do with the pages there.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its equal texts stays, how many there are, and the text's digest."""
    return exact_duplicates(_table(spark, folder, "documents")).select(
        "document.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of texts that share four fifths of their four-word shingles with it."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4).select(
        "document.doc_id", "n_shingles", "component_id", "kept")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the bytes that go because an earlier one has them in a passage of 50 bytes."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeats(_table(spark, folder, "documents"), length=50).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept_text", 256).alias("kept_sha256"), "spans")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the counts that the quality rules use and whether it stays."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_echo_words")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the words that a mix of all sources at weights 5, 2, 1 takes from it."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the ids of its SentencePiece pieces and whether they decode to the text."""
    encoded = encode_pieces(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), keep=["doc_id"])
    return encoded.select("document.doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "restored", "token_ids")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its exact number of tokens and how much of it fits 2,048 tokens."""
    counted = count_tokens(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 2048, keep=["doc_id"])
    return counted.select("document.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"), "fit_bytes")


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as one stream of token ids, and report what the files hold of each."""
    parts = write_token_files(_table(spark, folder, "documents"), fresh_folder(spark, "token-files"),
                              _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_documents(parts).withColumnRenamed("id", "doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """For each page, the URL rule that fits and whether to keep the page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, storing equal pages once, and report the records read back."""
    archives = write_archives(_table(spark, folder, "pages"), fresh_folder(spark, "archives"))
    return read_archives(archives, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its language by a model that a fixed quarter of the documents has no part in."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(documents.withColumn("held_out", held_out), documents.where(~held_out), keep=["doc_id", "held_out"])
    return found.select("document.doc_id", "document.held_out", F.col("language").alias("lang_pred"), "score", "stretches")


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how it was rearranged for fill-in-the-middle training, and digests of the outcome and of what restores from it."""
    moved = fill_in_middle(_table(spark, folder, "documents"), seed=1, rate=90, suffix_first=20)
    return moved.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
