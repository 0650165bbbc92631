"""Mine phrases whose words occur together far more often than apart.

Every word of a text starts a suffix: that word and up to three that follow it in
the same piece of text. A phrase of up to four words occurs as often as suffixes
begin with it, so counting phrases means sorting suffixes.

Suffixes are routed by their leading words: hashes of the words form a route key,
the first word in its highest bits, and ranges of keys are the parts. The ranges
are set from a sample to hold about as many suffixes each, so a common word, or a
common pair, spreads over several parts. A batch sends its suffixes for a part in
one row, equal ones as one.

A task sorts a part by multikey three-way quicksort of suffix pointers: each
partition is split by one word of a pivot suffix, and the equal partition goes on
with the next word. The size of an equal partition is the count of its phrase.
Partitions below the least count are abandoned, unless a phrase in them may reach
into another part; counts of such phrases are added up in the end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtrace.llm.tables import written

MOST_WORDS = 4
#: Bits of the route key that each leading word takes.
KEY_BITS = (22, 16, 13, 13)
#: Text whose suffixes one task sorts, and the suffixes sampled for each part.
PART_BYTES, SAMPLED_KEYS = 8_000_000, 100
#: Most parts that the driver keeps bounds of; beyond them parts grow with the texts.
MOST_PARTS = 100_000
# Text whose words a worker holds at a time; a longer text is a slice of its own.
SLICE_BYTES = 8_000_000
#: Rank groups of a language's phrases, so that no task ranks them all.
RANK_GROUPS = 64

UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
# Upper case goes, tabs are spaces and what ends a piece becomes a byte that no text holds.
READ = bytes.maketrans(UPPER + b"\t.,;:!?\n\x0b\x0c\r", LOWER + b" " + b"\xff" * 10)

BLOCK = "part int, lang string, words binary, suffixes binary, counts binary"


class Numbers(dict):
    """Numbers words in the order they come; 0 stands for no word."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self, lang: str) -> np.ndarray:
        """A 32-bit hash of each word, other ones for each language."""
        found = np.fromiter(map(zlib.crc32, self), np.uint64, len(self)) ^ np.uint64(zlib.crc32(lang.encode()))
        found[0] = 0
        return found


def suffixes_of(texts: Sequence[str]) -> tuple[Numbers, np.ndarray]:
    """The numbered words of the texts, and all suffixes: an array with a row for each place and a column for each suffix."""
    numbers = Numbers()
    words = b"\xff".join(text.encode() for text in texts).translate(READ).replace(b"\xff", b" \xff ").split()
    stream = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
    columns = [stream]
    for place in range(1, MOST_WORDS):
        following = np.append(stream[place:], np.zeros(min(place, len(stream)), np.int32))
        columns.append(np.where(columns[-1] > 0, following, 0))
    return numbers, np.stack(columns)[:, stream > 0]


def route_keys(suffixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The leading words' hashes in one number each; all suffixes that begin alike share its high bits."""
    keys = np.zeros(suffixes.shape[1], np.uint64)
    for column, bits in zip(suffixes, KEY_BITS, strict=True):
        keys = keys << np.uint64(bits) | hashes[column] >> np.uint64(32 - bits)
    return keys


def packed(words: list[bytes], suffixes: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Suffixes of the words numbered from 1 as compressed bytes."""
    narrow = np.uint16 if len(words) < 1 << 16 else np.uint32
    parts = {"words": b" ".join(words), "suffixes": suffixes.astype(narrow).tobytes(), "counts": counts.astype(np.int64).tobytes()}
    return {name: zlib.compress(part, 1) for name, part in parts.items()}


def unpacked(block: dict[str, bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    words, suffixes, counts = (zlib.decompress(block[name]) for name in ("words", "suffixes", "counts"))
    counts = np.frombuffer(counts, np.int64)
    narrow = np.uint16 if len(suffixes) == 2 * MOST_WORDS * len(counts) else np.uint32
    return words.split(b" "), np.frombuffer(suffixes, narrow).reshape(MOST_WORDS, -1), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Texts of one language, up to ``SLICE_BYTES`` at a time."""
    held: dict[str, list[str]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= SLICE_BYTES:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def part_bounds(texts: DataFrame, part_bytes: int = PART_BYTES) -> list[int]:
    """Route keys at which a new part begins, from suffixes of a sample of the texts; they only set the parts' sizes."""
    rows, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = min(MOST_PARTS, 1 + size // part_bytes)
    if parts == 1:
        return []
    wanted = SAMPLED_KEYS * parts

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(0)
        for lang, found in _slices(batches):
            numbers, suffixes = suffixes_of(found)
            some = suffixes[:, draw.random(suffixes.shape[1]) < share]
            yield pa.RecordBatch.from_pydict({"key": route_keys(some, numbers.hashes(lang)).view(np.int64)})

    # A text has about a word for every seven bytes; some hundred keys of each sampled text are enough.
    fraction = min(1.0, wanted / 20 / rows)
    share = min(1.0, 7 * wanted / (size * fraction))
    sample = texts.sample(fraction, seed=1).mapInArrow(keys, "key long").toArrow()["key"].to_numpy()
    ordered = np.sort(sample.view(np.uint64))
    return np.unique(ordered[len(ordered) * np.arange(1, parts) // parts]).tolist() if len(ordered) else []


def routed_suffixes(texts: DataFrame, bounds: list[int]) -> DataFrame:
    """The suffixes of all texts in rows of ``BLOCK``, one for each part and slice of texts."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.array(bounds, np.uint64)
        for lang, found in _slices(batches):
            numbers, suffixes = suffixes_of(found)
            if not suffixes.size:
                continue
            keys = route_keys(suffixes, numbers.hashes(lang))
            order = np.argsort(keys)
            keys, suffixes = keys[order], suffixes[:, order]
            first = np.flatnonzero(np.append(True, (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)))
            counts = np.diff(np.append(first, len(keys)))
            keys, suffixes, words = keys[first], suffixes[:, first], list(numbers)
            edges = np.concatenate(([0], np.searchsorted(keys, starts), [len(keys)]))
            for part in np.flatnonzero(np.diff(edges)).tolist():
                span = slice(edges[part], edges[part + 1])
                used, local = np.unique(np.append(0, suffixes[:, span]), return_inverse=True)
                block = packed([words[i] for i in used[1:].tolist()], local[1:], counts[span])
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "lang": [lang], **{k: [v] for k, v in block.items()}})

    return texts.mapInArrow(route, BLOCK)


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, shared: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by multikey three-way quicksort; of each frequent prefix one suffix that has it, its words and its count.

    ``suffixes`` has a row for each place, 0 where a suffix has ended. ``shared``
    marks, in the same shape, prefixes that are found whatever their count. All
    partitions are split side by side, once in each round.
    """
    # In random order any pointer of a partition is a fair pivot.
    pointers = np.random.default_rng(0).permutation(suffixes.shape[1])
    partition, place = np.zeros(len(pointers), np.int64), np.zeros(1, np.int64)
    found = [np.zeros((3, 0), np.int64)]
    while len(pointers):
        at = place[partition]
        words, weights = suffixes[at, pointers], counts[pointers]
        pivot = np.zeros(len(place), np.int64)
        pivot[partition] = words
        side = 3 * partition + 1 + np.sign(words - pivot[partition])
        sizes = np.bincount(side, weights, 3 * len(place)).astype(np.int64)
        go_on = sizes >= least
        go_on[side[shared[at, pointers]]] = True
        go_on[1::3] &= pivot > 0
        places = np.repeat(place, 3)
        places[1::3] += 1
        member = np.zeros(len(sizes), np.int64)
        member[side] = pointers
        equal = 1 + 3 * np.flatnonzero(go_on[1::3])
        found.append(np.stack((member[equal], places[equal], sizes[equal])))
        go_on &= places < len(suffixes)
        stay = go_on[side]
        pointers, partition, place = pointers[stay], (np.cumsum(go_on) - 1)[side[stay]], places[go_on]
    return tuple(np.concatenate(found, axis=1))


def _count_part(table: pa.Table, bounds: list[int], least: int) -> Iterator[tuple[str, str, int, int]]:
    """Language, phrase, number of words and count of the phrases of one part; no words stand for all words of the language."""
    part = table["part"][0].as_py()
    low, high = [0, *bounds][part], [*bounds, 1 << 64][part] - 1
    for lang in table["lang"].unique().to_pylist():
        numbers, suffixes, counts = Numbers(), [], []
        for block in table.filter(pa.compute.equal(table["lang"], lang)).to_pylist():
            words, local, times = unpacked(block)
            number = np.fromiter((0, *map(numbers.__getitem__, words)), np.int32, 1 + len(words))
            suffixes.append(number[local])
            counts.append(times)
        suffixes, counts = np.concatenate(suffixes, axis=1), np.concatenate(counts)
        yield lang, "", 0, int(counts.sum())
        keys = route_keys(suffixes, numbers.hashes(lang))
        # Keys that a prefix can have: the bits of its words, then any.
        free = [np.uint64((1 << 64 - sum(KEY_BITS[:n])) - 1) for n in range(1, MOST_WORDS + 1)]
        shared = np.stack([((keys & ~rest) < np.uint64(low)) | ((keys | rest) > np.uint64(high)) for rest in free])
        words = list(numbers)
        for member, length, count in zip(*(x.tolist() for x in frequent_prefixes(suffixes, counts, shared, least)), strict=True):
            yield lang, b" ".join(words[i] for i in suffixes[:length, member].tolist()).decode(), length, count


def phrase_counts(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Columns ``lang, phrase, words, count``: all phrases of 1 to 4 words with at least ``least`` occurrences in a language.

    A-Z count as lower case, spaces and tabs separate words, and no phrase
    reaches across ``.,;:!?`` or the end of a line. The empty phrase of no words
    counts all words of the language. A null language is ``und``; null texts are
    empty. Languages without words have no rows.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    bounds = part_bounds(texts, part_bytes)

    def count(table: pa.Table) -> pa.Table:
        columns = zip(*_count_part(table, bounds, least), strict=True)
        return pa.table(dict(zip(("lang", "phrase", "words", "count"), map(list, columns), strict=True)))

    kind = "lang string, phrase string, words long, count long"
    found = routed_suffixes(texts, bounds).groupBy("part").applyInArrow(count, kind)
    whole = found.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return whole.where((F.col("count") >= least) | (F.col("words") == 0))


def collocations(
    docs: DataFrame, least: int = 30, most: int = 2000, lang: str = "lang", text: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Each language's ``most`` best phrases of 2 to 4 words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times; cut in two, its parts occur ``l`` and ``r``
    times, and the score is 2,000,000 a / (l + r), rounded down, at the cut where
    that is least (the first of equals). Phrases that occur within a longer one
    four times in five or more are left out. ``n`` counts all words of the
    language. Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = written(phrase_counts(docs, least, lang, text, part_bytes), "phrase-counts")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("parts"))

    def span(start: F.Column, length: F.Column) -> F.Column:
        return F.array_join(F.slice("parts", start, length), " ")

    # Every shorter phrase inside a longer one, with the longer one's count.
    lengths = F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1))
    inner = phrases.where("words > 2").withColumn("length", lengths)
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - F.col("length") + 1)))
    covered = inner.groupBy("lang", span(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * CAST(longer AS DECIMAL(20)) < 80 * CAST(a AS DECIMAL(20))")

    cuts = kept.select("lang", "phrase", "words", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": span(F.lit(1), F.col("k")), "right": span(F.col("k") + 1, F.col("words").cast("int") - F.col("k"))})
    known = counts.where("words BETWEEN 1 AND 3")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(7)) * CAST(a AS DECIMAL(20)) div (CAST(l AS DECIMAL(20)) + CAST(r AS DECIMAL(20)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r").withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS)))

    best = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "group"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= most)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
