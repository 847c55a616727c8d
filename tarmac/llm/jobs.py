"""One job per result table, each ``job(spark, tables_dir)`` over the text tables of a folder.

Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination,
    forced_cuts,
    license_scan,
    near_duplicates,
    pairwise_quality,
    phrase_stripes,
    piece_encoding,
    quality_rules,
    repeated_text,
    section_tokens,
    token_files,
    url_rules,
)
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside a held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scored = pairwise_quality.score_documents(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into packed token files and describe each document from the files read back."""
    path = fresh_dir(spark, "token-files")
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    docs = read_table(spark, tables_dir, "documents")
    return section_tokens.line_token_counts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or with edits."""
    docs = read_table(spark, tables_dir, "documents")
    return decontamination.find_benchmark_items(docs, read_table(spark, tables_dir, "benchmark"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and keep verdict of every document under the repetition and divergence rules."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with the digest of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    return piece_encoding.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""
    return repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents")).drop("kept_text")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of their ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents")
    tokens = forced_cuts.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return phrase_stripes.collocations(read_table(spark, tables_dir, "documents"))
