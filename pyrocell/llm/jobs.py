"""Jobs over a folder of tables: each reads its whole table and applies one operator to it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyrocell.llm import byte_bpe, fingerprints, html_text, jaccard_join, line_dedup, nearest, quality_rules, repeated_spans, sharding, source_mix, token_alignment, url_filter
from pyrocell.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"

SITE_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]

#: Weights of the sources in order, and all words the mix takes over those there are.
MIX_WEIGHTS, MIX_SHARE = [3.0, 1.0, 2.0], 1.5


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), SITE_RULES)


def tokenize_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    tokens = byte_bpe.load_tokens(spark, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = read_table(spark, folder, "documents").select("doc_id", byte_bpe.token_digests(spark, F.col("text"), tokens).alias("t"))
    return encoded.select("doc_id", "t.*")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, by rules learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.score_documents(docs, quality_rules.fit_rules(docs, read_table(spark, folder, "labels")))


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), 24)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, in the order of first use."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = source_mix.mix_sources(docs, MIX_WEIGHTS, share=MIX_SHARE)
    taken = mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "positions")
    return taken.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages"))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, beside an edited version and the next document."""
    return fingerprints.fingerprint_documents(read_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def drop_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its long repeated passages: a digest of the bytes, and the text.

    A character that was cut in the text is replaced.
    """
    left = repeated_spans.without_repeated_spans(read_table(spark, folder, "documents"))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def align_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document; ``tokenizers`` defaults to ``TOKENIZER_DIR``."""
    root = tokenizers or os.environ["TOKENIZER_DIR"]
    byte_level, pieces = (token_alignment.read_whole(spark, os.path.join(root, name)) for name in ALIGNED)
    return token_alignment.alignment_digests(read_table(spark, folder, "documents"), byte_level.decode(), pieces)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
