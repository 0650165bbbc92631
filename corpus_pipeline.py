"""From raw documents to training data in five stages.

Each stage takes the documents that the one before kept, as a written table,
so a lost executor only costs the stage at hand. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtrace.llm import decontaminate, piece_codec, pii, quality, simhash
from gridtrace.llm.queries import piece_model, table
from gridtrace.llm.tables import unused, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; null texts count as empty ones."""
    labels = table(spark, sf_dir, "labels").where(~quality.held_out(F.col("doc_id")))
    machine = quality.fit(docs, labels, metadata=["n_chars"])
    score = unused(docs, "score")
    return quality.with_score(docs, machine, score=score).where(F.col(score) >= 0.5).drop(score)


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of each row, as ids may be missing or repeated, and the key's name."""
    row = unused(docs, "row")
    return written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; ids that are null come last."""
    rows, row = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "text"), shingle_words=3, max_bits=3, doc_id="key")
    copies = groups.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(row))
    # Copies are a share of all documents, so both sides are sorted by row at any size.
    return rows.join(copies.hint("merge"), row, "left_anti").select(_columns(docs))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    rows, row = _numbered(docs)
    found = decontaminate.contamination(rows.select(row, "text"), table(spark, sf_dir, "benchmark"), doc_id=row)
    # As a table of its own its size is known, and Spark broadcasts it while it is small.
    bad = written(found.where(decontaminate.is_contaminated()).select(F.col("doc_id").alias(row)), "contaminated")
    return rows.join(bad, row, "left_anti").select(_columns(docs))


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind; null texts stay as they are."""
    spans = unused(docs, "spans")
    clean = pii.with_spans(docs, spans=spans).withColumn("text", pii.masked(F.col("text"), F.col(spans)))
    n_chars = F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return clean.withColumn("n_chars", n_chars).select(_columns(docs))


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of the documents, whatever characters are in their names."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns]


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids; ``text`` is what the ids decode to."""
    coded = piece_codec.with_ids(docs, piece_model(), decoded="text")
    return coded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("personal data", masked_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
