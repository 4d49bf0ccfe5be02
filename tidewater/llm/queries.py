"""Jobs over stored tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_dedup import exact_groups
from tidewater.llm.fill_middle import fill_in_middle, restored_text
from tidewater.llm.hard_negatives import mine_hard_negatives
from tidewater.llm.language_id import identify_languages, learn_languages
from tidewater.llm.license_scan import scan_licenses
from tidewater.llm.mixing import mix_sources
from tidewater.llm.ngram_join import similar_documents
from tidewater.llm.packing import pack_documents
from tidewater.llm.pseudo_likelihood import score_documents
from tidewater.llm.quality import judge_documents
from tidewater.llm.sharding import document_shards
from tidewater.llm.storage import new_folder
from tidewater.llm.url_rules import judge_urls
from tidewater.llm.warc import capture_digests, read_captures, write_archive

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the document with the largest id stays."""
    return exact_groups(documents(spark, data_dir), "doc_id", "text", keep_largest=True)


def consistent_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards by jump consistent hashing of their ids."""
    return document_shards(documents(spark, data_dir), shards=16)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources mixed to their target word counts, no document more than twice."""
    return mix_sources(documents(spark, data_dir)).drop("copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file(), window=2048)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return similar_documents(documents(spark, data_dir), words=3, percent=90)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and line-first quality verdict of every document."""
    return judge_documents(documents(spark, data_dir))


# Rules for crawled pages: decision, host, beginning of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and by its aliases."""
    return judge_urls(pages(spark, data_dir), URL_RULES)


def nested_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into web archives, read these back and store each capture whole."""
    path = new_folder(spark, "archive")
    write_archive(pages(spark, data_dir), path, date="2026-02-02T00:00:00Z")
    return read_captures(spark, path)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum up the stored capture of each page."""
    return capture_digests(nested_captures(spark, data_dir))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License texts and notices in all documents, with matched share and place."""
    return scan_licenses(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of those with a label."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out & F.col("doc_id").isNotNull()))
    return identify_languages(docs, model, held_out.alias("held_out"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all documents rearranged to fill in their middle, with digests of the text before and after."""
    rows = fill_in_middle(documents(spark, data_dir), seed=42)
    restored = restored_text(F.col("output"), F.col("form"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, on components in steps of 1/256.

    One label in seven is moved on by one, so that close vectors differ in label.
    A vector with a null or non-finite component takes no part.  Components beyond
    32 bits are cut to them.
    """
    raw = spark.read.schema(EMBEDDINGS_SCHEMA).parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    step = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * 256, F.lit(2.0**31 - 1)), F.lit(-(2.0**31)))).cast("int"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = raw.where(usable).select(F.col("vec_id").alias("id"), moved.alias("label"), step.alias("vector"))
    return mine_hard_negatives(vectors, F.col("id") % 50 == 0)
