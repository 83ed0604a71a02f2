"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents the stage before it kept, and the folder of tables.
``run`` applies them in order; what a stage returns is written to the shared folder, so that a
lost executor or a failed stage never costs the work before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocell.llm import byte_bpe, jaccard_join, line_dedup, quality_rules, source_mix
from pyrocell.llm.jobs import MIX_SHARE, MIX_WEIGHTS, VOCABULARY
from pyrocell.llm.staging import stored
from pyrocell.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject; they are learned from the labelled documents."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents of which no word is left."""
    kept = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.char_length("kept_text"))}
    return kept.select(*(changed.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source at its weight, in training order; a document may come twice."""
    return source_mix.mixed_documents(docs, MIX_WEIGHTS, share=MIX_SHARE)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    tokens = byte_bpe.load_tokens(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.select("doc_id", "source", byte_bpe.token_ids(spark, F.col("text"), tokens).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
