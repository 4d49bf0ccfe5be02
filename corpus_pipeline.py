"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  All stages but the
last return documents; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.exact_dedup import drop_exact_copies
from tidewater.llm.mixing import mix_sources, repeat_documents
from tidewater.llm.ngram_join import keep_one_of_similar
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import clean_documents
from tidewater.llm.queries import documents, tokenizer_file
from tidewater.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that fail a rule, and documents that lose too much with them."""
    return clean_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs, "doc_id", "text")


def similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_similar(docs, words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return repeat_documents(docs, mix_sources(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), window=2048)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_copies),
    ("near duplicates", similar_texts),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
