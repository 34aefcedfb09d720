"""The operators of this package run on the tables of a data folder, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.archives import read_archives, write_archives
from kestrel.llm.decontaminate import find_leaks
from kestrel.llm.infill import digest_pieces, infill_pieces
from kestrel.llm.jaccard import near_duplicate_classes
from kestrel.llm.packing import pack_documents
from kestrel.llm.passages import score_quality
from kestrel.llm.quality import rate_quality
from kestrel.llm.search import rank_documents
from kestrel.llm.secrets import find_secrets
from kestrel.llm.suffix_lm import score_texts
from kestrel.llm.token_files import read_tokens, write_tokens
from kestrel.llm.toxicity import score_toxicity
from kestrel.llm.urls import judge_urls
from kestrel.session import scratch_folder
from kestrel.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and give each one's place and checksum as read back."""
    folder = scratch_folder(spark, "token_files")
    write_tokens(read_table(spark, data_dir, "documents"), folder)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and give each one's record as read back."""
    folder = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawl filter's verdict on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id", "leaks.*")
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return leaks.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("secrets", lambda x: x["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return rate_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of three-word shingles and its component of texts that are 90% alike."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9)


def fifth(remainder: int) -> F.Column:
    """The documents that a job leaves out of its training: a fifth by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a suffix tree learned from four fifths of them."""
    return score_texts(read_table(spark, data_dir, "documents"), held_out=fifth(1))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from labelled ones among four fifths of them."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fifth(0))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle text, by form and checksum, and that of the text restored from it."""
    pieces = infill_pieces(read_table(spark, data_dir, "documents"))
    return digest_pieces(pieces).withColumnRenamed("n_chars", "n")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by its passages, learned from labelled ones among four fifths of them."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fifth(0))
