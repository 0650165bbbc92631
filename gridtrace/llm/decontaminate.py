"""Find benchmark passages in documents: every run of words that an item's text shares with a document.

An item is cut into windows of consecutive words; a shorter item is one
window. This is a set join on word shingles with prefix filtering. A window is
only contained in a document that has all of its shingles, so one shingle, the
rarest in the whole corpus, is the prefix to join on. Documents pass on just
the places where such a shingle may start, found with a bitmap of fixed size,
and the words around them. Each candidate window must fit between the ends of
the document and equal its words there.

Words are runs of digits, letters of a to z (A-Z count as lower case) and
characters outside ASCII. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.hashing import shingle_hashes, word_hashes
from gridtrace.llm.tables import written

SHINGLE_WORDS = 3
BITMAP_BITS = 1 << 23

# Byte by byte: word characters stay, A-Z become lower case, all else becomes a space.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BITMAP_BITS - 1)).astype(np.int64)


class Batch:
    """Word and shingle hashes of many texts at once."""

    def __init__(self, texts: list[str | None]):
        self.texts = [(t or "").encode().translate(TO_WORDS) for t in texts]
        lengths = np.fromiter(map(len, self.texts), np.int64, len(texts)) + 1
        self.hashes, starts = word_hashes(b" ".join(self.texts))
        self.first = np.searchsorted(starts, np.cumsum(lengths) - lengths)
        self.counts = np.diff(np.append(self.first, len(starts)))
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def marked(self, size: int, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the shingles of ``size`` words that are in the bitmap, and their hashes."""
        hashes = shingle_hashes(self.hashes, size)
        at = np.flatnonzero(bitmap[_bits(hashes)])
        at = at[self.text[at] == self.text[at + size - 1]]
        return at, hashes[at]


def item_windows(items: DataFrame, window_words: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Each shingle of each window: ``item_id``, ``words`` (the window's, space-joined), ``size``, ``shingle`` and ``offset``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                clean = (text or "").encode().translate(TO_WORDS)
                words, hashes = clean.decode().split(" "), word_hashes(clean)[0]
                words = [w for w in words if w]
                length = min(window_words, len(words))
                size = min(SHINGLE_WORDS, length)
                shingles = shingle_hashes(hashes, size).view(np.int64).tolist() if words else []
                for start in range(len(words) - length + 1 if words else 0):
                    window = " ".join(words[start : start + length])
                    rows += [(item, window, size, shingles[start + i], i) for i in range(length - size + 1)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int32()]
            names = ["item_id", "words", "size", "shingle", "offset"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    rows = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    return rows.mapInArrow(cut, "item_id string, words string, size int, shingle long, offset int")


def bitmaps(shingles: DataFrame) -> dict[int, np.ndarray]:
    """For each shingle size a bitmap of the hashes; its size doesn't depend on their number."""
    bits = shingles.select("size", F.col("shingle").bitwiseAND(F.lit(BITMAP_BITS - 1)).cast("int").alias("bit")).distinct()
    table, out = bits.toArrow(), {}
    sizes, places = table["size"].to_numpy(), table["bit"].to_numpy()
    for size in np.unique(sizes).tolist():
        out[size] = np.zeros(BITMAP_BITS, bool)
        out[size][places[sizes == size]] = True
    return {size: np.packbits(bitmap) for size, bitmap in out.items()}


def shingle_counts(docs: DataFrame, marks: dict[int, np.ndarray]) -> DataFrame:
    """How often the marked shingles occur in all texts: ``shingle`` and ``occurs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps = {size: np.unpackbits(packed).view(bool) for size, packed in marks.items()}
        for rows in batches:
            batch = Batch(rows["text"].to_pylist())
            found = np.concatenate([np.zeros(0, np.uint64), *(batch.marked(size, bitmap)[1] for size, bitmap in maps.items())])
            hashes, counts = np.unique(found, return_counts=True)
            yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))], ["shingle", "occurs"])

    return docs.select("text").mapInArrow(count, "shingle long, occurs long").groupBy("shingle").agg(F.sum("occurs").alias("occurs"))


def _places(docs: DataFrame, marks: dict[int, np.ndarray], window_words: int) -> DataFrame:
    """Each document's number of words and the places where a window's rarest shingle may start."""
    kind = "struct<n_words: long, places: array<struct<shingle: long, at: int, before: int, words: string>>>"

    @F.arrow_udf(kind)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        maps = {size: np.unpackbits(packed).view(bool) for size, packed in marks.items()}
        for texts in batches:
            batch = Batch(texts.to_pylist())
            found = [batch.marked(size, bitmap) for size, bitmap in maps.items()]
            at = np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])
            hashes = np.concatenate([np.zeros(0, np.uint64), *(f[1] for f in found)])
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            owner = batch.text[at]
            within = at - batch.first[owner]
            before = np.minimum(within, window_words - 1)
            around, words, last = [], [], -1
            for text, place, left in zip(owner.tolist(), within.tolist(), before.tolist(), strict=True):
                if text != last:
                    words, last = batch.texts[text].split(), text
                around.append(b" ".join(words[place - left : place + window_words]).decode())
            edges = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
            columns = [pa.array(hashes.view(np.int64)), pa.array(within.astype(np.int32)), pa.array(before.astype(np.int32)), pa.array(around, pa.string())]
            places = pa.StructArray.from_arrays(columns, ["shingle", "at", "before", "words"])
            places = pa.ListArray.from_arrays(pa.array(edges), places)
            yield pa.StructArray.from_arrays([pa.array(batch.counts.astype(np.int64)), places], ["n_words", "places"])

    return docs.withColumn("scan", scan("text")).select("doc_id", "scan.n_words", "scan.places")


def contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 13, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``items`` are the ids (as sorted strings) of the items with such windows,
    and ``spans`` the covered stretches as ``from`` and ``to`` in words. Items
    without an id cover words like any other but are not named. Null texts have
    no words.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shingles = written(item_windows(items, window_words, item_id, item_text), "item-shingles")
    counts = shingle_counts(docs, bitmaps(shingles))
    rarest = F.min(F.struct(F.coalesce("occurs", F.lit(0)).alias("occurs"), "shingle", "offset", "size"))
    windows = shingles.join(counts, "shingle", "left").groupBy("words").agg(rarest.alias("rarest"), F.collect_set("item_id").alias("items"))
    windows = written(windows.select("rarest.*", F.split("words", " ").alias("words"), "items"), "item-windows")
    # One row per shingle, so that a place in a document joins once whatever the number of windows around it.
    by_shingle = windows.groupBy("shingle").agg(F.collect_list(F.struct("offset", "words", "items")).alias("windows"))

    scanned = _places(docs, bitmaps(windows), window_words).withColumn("row", F.monotonically_increasing_id())
    scanned = written(scanned, "document-places")
    places = scanned.select("row", F.explode("places").alias("place")).select("row", "place.*")
    places = places.join(by_shingle, "shingle").withColumn("words", F.split("words", " "))

    def fits(window):
        start = F.col("before") - window["offset"]
        return (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size(window["words"])) == window["words"])

    hits = F.transform(F.filter("windows", fits), lambda w: F.struct(
        (F.col("at") - w["offset"]).alias("from"), (F.col("at") - w["offset"] + F.size(w["words"])).alias("to"), w["items"].alias("items")
    ))
    found = places.select("row", hits.alias("hits")).where(F.size("hits") > 0)
    found = found.groupBy("row").agg(F.flatten(F.collect_list("hits")).alias("hits"))
    merged = F.expr("""
        aggregate(array_sort(transform(hits, h -> struct(h.`from`, h.`to`))), CAST(array() AS array<struct<`from`: int, `to`: int>>),
          (done, h) -> CASE WHEN size(done) > 0 AND element_at(done, -1).`to` >= h.`from`
            THEN concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).`from` AS `from`, greatest(element_at(done, -1).`to`, h.`to`) AS `to`)))
            ELSE concat(done, array(h)) END)""")
    found = found.select("row", merged.alias("spans"), F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"))
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<from: int, to: int>>")).alias("spans"),
    )



def is_contaminated(words_per_hit: int = 20) -> Column:
    """Whether one word in ``words_per_hit`` or more is hit, over the columns of ``contamination``."""
    return (F.col("n_hit") > 0) & (words_per_hit * F.col("n_hit") >= F.col("n_words"))
