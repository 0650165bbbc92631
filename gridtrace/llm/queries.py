"""The text operators applied to whole corpus tables, with production settings.

Each query takes a session and the folder of the tables, and returns one row
per document, page, conversation or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.llm import (
    byte_codec, chat, collocations, decontaminate, embedding_dedup, filter_audit, html_text, piece_codec, pii, quality, simhash, token_counts, url_filter,
)

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 4096
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and the digest of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = piece_codec.with_ids(docs, piece_model(tokenizers), decoded="decoded")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document: counts by kind and the places of all spans."""
    found = pii.with_spans(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "pii")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii", lambda s: s["kind"].isin(pii.BASE_KINDS))
    return found.select(
        "doc_id", *(number(kind) for kind in pii.BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("pii")).alias("spans")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model trained on two thirds of the labelled documents."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    machine = quality.fit(docs, labels.where(~quality.held_out(F.col("doc_id"))), metadata=["n_chars"])
    scored = quality.with_score(docs.select("doc_id", "text", "n_chars"), machine)
    return scored.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    counted = token_counts.with_token_count(docs, piece_model(tokenizers))
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Each conversation formatted for training, with digests of what its output gives back."""
    formed = chat.formatted_conversations(turns)
    read = formed.select(
        "conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"), "broken_at",
    )
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "broken_at",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.main_texts(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, and by which rule."""
    judged = url_filter.judged(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the group it belongs to."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"), cosine=0.9)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontaminate.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.is_contaminated().alias("contaminated"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes per language, at every step of every order of them.

    The filters: A few words, B repeated words, C many capitals, D markup
    characters, E copies of a document with a smaller id.
    """
    counted = filter_audit.counted_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_audit.audit(counted, "ABCDE", others=["good", "toxic"])


def byte_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of the bytes decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = byte_codec.with_ids(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most clearly."""
    return collocations.collocations(table(spark, folder, "documents"), least=30, most=2000)
