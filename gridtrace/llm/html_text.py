"""Main text of web pages: the article without the page around it.

A page is read into blocks of text. Blocks in elements that are never content
(menus, footers, adverts, comments and so on) go, and so do forms, unless they
hold most of the page.

Then every page is judged by what its host repeats. The word streams of all
pages of a host form one suffix array: a table of suffixes, cut to ``RUN_WORDS``
words and hashed, in which equal ones from different pages are long repeated
substrings. They are boilerplate if a tenth of the host's pages have them, and at
least ``LEAST_PAGES``; what fewer pages share, such as a quotation, stays.

The main text is the part of the page that has most text left without
boilerplate. If the markup says that this is the main part or the article, its
blocks are the main text, whole: passages that several articles share stay. So
they do if a mark decides on the page with its boilerplate. A mark doesn't decide
if another element, next to it, holds more text outside of links, as a story next
to a teaser does. Then that one element is the main text, never the whole page.

Near copies of a page count as one page, so a text isn't boilerplate for being
published twice. Near copies differ in a tenth of their runs, or in a line or
two. What half of a host's pages have, and at least ``TEMPLATE_PAGES``, is its
template and makes no page a copy of another.

Spark deals the suffixes to parts by host and hash. A task sorts the suffixes of
its parts and passes on only those that several pages have.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtrace.llm.components import component_roots
from gridtrace.llm.hashing import shingle_hashes, word_hashes
from gridtrace.llm.tables import written
from gridtrace.llm.url_filter import host_of

RUN_WORDS = 8
LEAST_PAGES = 3
TEMPLATE_PAGES = 10
#: A run's key: its bucket and further bits. A host has a part for each bucket and one for the sizes of its pages.
BUCKET_BITS, KEY_BITS = 4, 32
BUCKETS, PARTS_OF_HOST = 1 << BUCKET_BITS, 2 << BUCKET_BITS
# Runs that a task holds at least before it compares them.
RUNS_AT_ONCE = 2_000_000
#: Runs that several pages of a host have, with the first of these pages and their number, and the number of runs of every page.
SHARED = "host long, page long, run long, first long, pages long, size long"
#: Parts of a page; an article inside the main part belongs to that.
OTHER, ARTICLE, MAIN = range(3)
SHOWN, FORM, HIDDEN = range(3)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress q rb rp rt rtc ruby s samp"
    " small source span strike strong sub sup time track tt u var wbr".split()
)
RAW = set("script style title textarea noscript template iframe svg math".split())
WHOLE = set("html body main article".split())
NEVER_CONTENT = set("nav footer aside button select dialog menu".split())
NEVER_CLASSES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer masthead menu modal nav"
    " navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Class names that begin so speak of a layout's parts, not of the element itself.
ABOUT_LAYOUT = set("has hide no with without".split())
NEVER_ROLES = set("navigation banner contentinfo complementary search dialog alert".split())

TOKEN = re.compile(r"""<!--(?:.*?-->|.*+)|<([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|</([a-zA-Z][^\s/>]*+)[^>]*+>|<[!?/][^>]*+>|[^<]++|<""", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _names(value: str) -> set[str]:
    """The first and last part of each class name, as ``cookie`` and ``notice`` of ``cookie-notice``."""
    parts = [name.split("-") for name in re.sub(r"(?<=[a-z])(?=[A-Z])|_+", "-", value).lower().split()]
    parts = [[part for part in name if part] for name in parts]
    return {end for name in parts if name and name[0] not in ABOUT_LAYOUT for end in (name[0], name[-1])}


def _shown(tag: str, attributes: str, in_text: bool) -> int:
    """Whether an element is shown, a form or hidden; a header is shown in an article or the main part."""
    if tag in NEVER_CONTENT or (tag == "header" and not in_text):
        return HIDDEN
    shown = FORM if tag == "form" else SHOWN
    for name, *values in ATTRIBUTE.findall(attributes) if attributes else ():
        value, role = "".join(values), name.lower() == "role"
        words = set(value.lower().split()) if role else _names(value)
        # Pages and articles are named after what surrounds them, too.
        if words & (NEVER_ROLES if role else NEVER_CLASSES) and (role or tag not in WHOLE):
            return HIDDEN
        if role and "form" in words:
            shown = FORM
    return shown


class Block(NamedTuple):
    """Text of a page, the part of the page it is in, its element and whether it is mostly links.

    The element is the outermost one around the block that holds no article or
    main part; blocks in those have 0.
    """

    text: str
    part: int
    element: int = 0
    links: bool = False


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that are shown, with white space and character references resolved.

    Text in forms counts if it is more than all other text: such a form is around
    the page. Unclosed elements end with the one around them. A page cut off
    inside a tag or comment ends there.
    """
    blocks, parts, linked = [], [], 0
    # Open elements: tag, whether text inside is shown, the part of the page, a number, and whether it is in a link.
    stack = [("", SHOWN, OTHER, 0, False)]
    # Of each element the one around it, and whether an article or main part is inside.
    around, marked = [0], [False]
    at, size = 0, len(html)

    def close_block() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            blocks.append((text, *stack[-1][1:4], 2 * linked > len(text)))
        parts.clear()
        linked = 0

    while at < size:
        found = TOKEN.match(html, at)
        at = found.end()
        tag, attributes, closed = found[1], found[2], found[3]
        if tag:
            tag = tag.lower()
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = end.end() if end and not attributes.endswith("/") else at if attributes.endswith("/") else size
                continue
            if tag not in INLINE and tag != "br":
                close_block()
            if tag == "br":
                parts.append(" ")
            if tag in VOID:
                continue
            _, shown, part, number, link = stack[-1]
            if tag in ("article", "main"):
                # A form around an article doesn't hide it.
                shown = SHOWN if shown == FORM else shown
                part = part or (MAIN if tag == "main" else ARTICLE)
            shown = max(shown, _shown(tag, attributes, part != OTHER))
            if tag not in INLINE:
                around.append(number)
                number = len(marked)
                marked.append(False)
                while part and shown == SHOWN and not marked[number]:
                    marked[number] = True
                    number = around[number]
                number = len(marked) - 1
            stack.append((tag, shown, part, number, tag == "a" or (link and tag in INLINE)))
        elif closed:
            closed = closed.lower()
            if closed not in INLINE:
                close_block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == closed:
                    del stack[depth:]
                    break
                # An inline end tag doesn't reach out of its block.
                if closed in INLINE and stack[depth][0] not in INLINE:
                    break
        elif found[0][0] != "<":
            if stack[-1][1] != HIDDEN:
                parts.append(unescape(found[0]))
                linked += len(parts[-1]) if stack[-1][4] else 0
        elif found[0] == "<":
            if re.match(r"[a-zA-Z/!?]", html[at : at + 1]):
                # A tag with an unclosed quote ends at the next bracket, one without any ends the page.
                at = html.find(">", at) + 1 or size
            elif stack[-1][1] != HIDDEN:
                parts.append("<")
    close_block()
    in_forms = sum(len(text) for text, shown, *_ in blocks if shown == FORM)
    whole = 2 * in_forms > sum(len(text) for text, *_ in blocks)
    # Elements are numbered from the outside in, so each finds the outermost one around it that has no mark inside.
    outermost = list(range(len(around)))
    for number in range(1, len(around)):
        if not marked[around[number]]:
            outermost[number] = outermost[around[number]]
    return [Block(text, part, 0 if part else outermost[number], links) for text, shown, part, number, links in blocks if whole or shown == SHOWN]


def story(blocks: list[Block]) -> tuple[list[int], bool]:
    """Places of the blocks that are the main text, and whether a mark says so.

    It is the main part, with articles outside it if they hold more, or the
    unmarked element that has more text than those outside of links.
    """
    size = [sum(len(b.text) for b in blocks if b.part == part) for part in (OTHER, ARTICLE, MAIN)]
    least = MAIN if size[MAIN] >= size[ARTICLE] else ARTICLE
    weights = Counter()
    for block in blocks:
        weights[block.element] += 0 if block.part or block.links else len(block.text)
    element, weight = max(weights.items(), key=lambda item: (item[1], -item[0]), default=(0, 0))
    if any(size[least:]) and sum(size[least:]) >= weight:
        return [i for i, b in enumerate(blocks) if b.part >= least], True
    return [i for i, b in enumerate(blocks) if not b.part and b.element == element], False


def run_keys(words: np.ndarray) -> np.ndarray:
    """A key of each run of ``RUN_WORDS`` words, from the words' hashes: a bucket in the highest bits, then ``KEY_BITS`` bits."""
    return (shingle_hashes(words, RUN_WORDS) >> np.uint64(64 - KEY_BITS - BUCKET_BITS)).astype(np.int64)


def _stream(blocks: list[Block]) -> bytes:
    """The words of a page, with a space between."""
    return " ".join(block.text for block in blocks).encode()


def _page_key(host: int, stream: bytes) -> int:
    """The key of a host's page; copies of its text have the same."""
    return int.from_bytes(blake2b(stream, digest_size=8, salt=host.to_bytes(8, "big", signed=True)).digest(), "big", signed=True)


def _page_runs(hosts: pa.Array, html: pa.Array) -> pa.Array:
    """Each page's key and its different runs by bucket; one more list holds their number, if there are any."""
    pages, runs, ends = [], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for host, page in zip(hosts.to_pylist(), html.to_pylist(), strict=True):
        stream = _stream(blocks_of(page or ""))
        keys = np.unique(run_keys(word_hashes(stream)[0]))
        pages.append(_page_key(host, stream))
        runs += [keys, np.array([len(keys)])[: len(keys)]]
        within = np.append(np.searchsorted(keys, np.arange(1, BUCKETS + 1) << KEY_BITS), len(keys) + min(len(keys), 1))
        ends.append(ends[-1][-1] + within)
    low = pa.array(np.concatenate(runs).astype(np.uint32).view(np.int32))
    buckets = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), low)
    starts = pa.array(np.arange(len(pages) + 1, dtype=np.int32) * (BUCKETS + 1))
    return pa.StructArray.from_arrays([pa.array(pages, pa.int64()), pa.ListArray.from_arrays(starts, buckets)], ["page", "runs"])


def _shared(part: np.ndarray, page: np.ndarray, size: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    """Rows of ``SHARED``, from all rows of some parts in order: number of runs of each row, and all runs."""
    bucket = part & (PARTS_OF_HOST - 1)
    # Runs that more than one row has, sorted with their pages; copies of a page are one.
    row = np.repeat(np.arange(len(part), dtype=np.int32), size)
    key = (np.cumsum(np.diff(part, prepend=part[:1]) != 0)[row] << KEY_BITS) | runs.view(np.uint32)
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    order = order[(np.append(same, False) | np.append(False, same)) & (bucket[row[order]] < BUCKETS)] if len(order) else order
    order = order[np.lexsort((page[row[order]], key[order]))]
    key, row, low = key[order], row[order], runs.view(np.uint32)[order].astype(np.int64)
    new = np.ones(len(key), bool)
    new[1:] = (np.diff(key) != 0) | (np.diff(page[row]) != 0)
    key, row, low = key[new], row[new], low[new]
    _, first, group, pages = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    first, pages = page[row][first][group], pages[group]
    kept = pages > 1
    row, low, first, pages = row[kept], low[kept], first[kept], pages[kept]
    # Numbers of runs: one for each page.
    sized = np.flatnonzero(bucket == BUCKETS)
    sized = sized[np.unique(page[sized], return_index=True)[1]]
    numbers = runs[np.cumsum(size)[sized] - 1]
    none, rows = np.zeros(len(sized), np.int64), np.concatenate((row, sized))
    is_size = np.arange(len(rows)) >= len(row)
    columns = [part[rows] & -PARTS_OF_HOST, page[rows], *(np.concatenate((x, none)) for x in ((bucket[row] << KEY_BITS) | low, first, pages))]
    columns = [pa.array(x, pa.int64(), mask=is_size if i > 1 else None) for i, x in enumerate(columns)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate((row * 0, numbers)), pa.int64(), mask=~is_size)], [c.split()[0] for c in SHARED.split(", ")])


def _shared_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``SHARED`` from rows of ``part, page, runs`` sorted by part. Only whole parts are compared."""
    held, size = [], 0
    for batch in batches:
        part, page, runs = (batch.column(i) for i in range(3))
        part, page, sizes, runs = part.to_numpy(), page.to_numpy(), runs.value_lengths().to_numpy(), runs.flatten().to_numpy()
        if size >= RUNS_AT_ONCE and len(part) and part[-1] != held[-1][0][-1]:
            # Rows that still belong to the last part held.
            cut = np.searchsorted(part, held[-1][0][-1], "right")
            at = sizes[:cut].sum()
            held.append((part[:cut], page[:cut], sizes[:cut], runs[:at]))
            yield _shared(*map(np.concatenate, zip(*held, strict=True)))
            held, size, part, page, sizes, runs = [], 0, part[cut:], page[cut:], sizes[cut:], runs[at:]
        if len(part):
            held.append((part, page, sizes, runs))
            size += len(runs)
    if held:
        yield _shared(*map(np.concatenate, zip(*held, strict=True)))


def _boilerplate(shared: DataFrame) -> DataFrame:
    """``host`` and ``run`` of the runs that belong to a host's pages in general, not to one text and its copies."""
    sizes = shared.where("size IS NOT NULL").select("host", "page")
    hosts = written(sizes.groupBy("host").agg(F.count("*").alias("of")), "hosts")
    template = (F.col("pages") >= TEMPLATE_PAGES) & (2 * F.col("pages") >= F.col("of"))
    own = F.collect_list(F.when(~template, F.struct("run", "first"))).alias("own")
    pages = shared.join(hosts, "host").groupBy("page").agg(own, (F.max("size") - F.count_if(template)).alias("all"))
    # Copies have over half of their own runs in common, so only such pages are compared.
    pages = written(pages.where(2 * F.size("own") > F.col("all")), "close-pages")
    # A page is compared with the first page of each run, if that one leads a tenth of its runs: ten pages at most.
    led = pages.select("page", "all", F.explode("own.first").alias("first")).groupBy("page", "all", "first").agg(F.count("*").alias("led"))
    led = led.where((F.col("page") != F.col("first")) & (10 * F.col("led") >= F.col("all"))).select("page", "first")
    pairs = led.join(pages.select("page", F.col("own.run").alias("runs"), "all"), "page")
    pairs = pairs.join(pages.select(F.col("page").alias("first"), F.col("own.run").alias("first_runs"), F.col("all").alias("first_all")), "first")
    pairs = pairs.select("page", "first", F.size(F.array_intersect("runs", "first_runs")).alias("both"), F.greatest("all", "first_all").alias("all"))
    copies = pairs.where((2 * F.col("both") > F.col("all")) & (F.col("all") - F.col("both") <= F.greatest(F.col("all") / 10, F.lit(2 * RUN_WORDS))))
    roots = written(component_roots(copies, "page", "first").withColumnRenamed("node", "page"), "copies")
    original = F.coalesce("root", "page").alias("original")
    originals = sizes.join(roots, "page", "left").select("host", original).distinct().groupBy("host").agg(F.count("*").alias("of"))
    found = shared.where(F.col("pages") >= LEAST_PAGES).join(roots, "page", "left").select("host", "run", original).distinct()
    found = found.groupBy("host", "run").agg(F.count("*").alias("on")).where(F.col("on") >= LEAST_PAGES)
    return written(found.join(originals, "host").where(10 * F.col("on") >= F.col("of")).select("host", "run"), "boilerplate")


def _repeated_runs(pages: DataFrame) -> DataFrame:
    """``page`` and ``gone``, the keys of its runs that are boilerplate, of the pages that have any.

    A page sends its runs to the parts of its host, one for each bucket. Only
    runs that several pages have go on from there.
    """
    read = F.arrow_udf(_page_runs, "struct<page: long, runs: array<array<int>>>")
    runs = pages.select("host", read("host", "html").alias("read")).select("host", "read.page", F.posexplode("read.runs").alias("bucket", "runs"))
    part = F.col("host").bitwiseOR(F.col("bucket").cast("long")).alias("part")
    parts = runs.where(F.size("runs") > 0).select(part, "page", "runs").repartition("part").sortWithinPartitions("part")
    shared = written(parts.mapInArrow(_shared_runs, SHARED), "shared-runs")
    found = shared.select("host", "page", "run").join(_boilerplate(shared), ["host", "run"])
    return written(found.groupBy("page").agg(F.collect_list("run").alias("gone")), "repeated")


def without_spans(blocks: list[Block], spans: list[tuple[int, int]]) -> list[Block]:
    """The blocks without the words in the given ranges."""
    words = [block.text.split(" ") for block in blocks]
    stays = bytearray(b"\1") * sum(map(len, words))
    for start, end in spans:
        stays[start:end] = bytes(end - start)
    stays = iter(stays)
    # Each block takes as many marks as it has words.
    return [b._replace(text=" ".join(compress(own, islice(stays, len(own))))) for b, own in zip(blocks, words, strict=True)]


def main_text(blocks: list[Block], gone: list[int]) -> str:
    """The main text of a page, given the keys of its runs that are boilerplate.

    What is left without them says which part it is. If that is a marked one, or
    if a mark decides on the whole page, its text is whole.
    """
    left = blocks
    if gone:
        starts = np.flatnonzero(np.isin(run_keys(word_hashes(_stream(blocks))[0]), gone)).tolist()
        left = without_spans(blocks, [(at, at + RUN_WORDS) for at in starts])
    chosen, sure = story(left)
    if gone and not sure:
        marked, sure = story(blocks)
        chosen = marked if sure else chosen
    return "\n".join(text for i in chosen if (text := (blocks if sure else left)[i].text))


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, blocks joined by line ends.

    Null and empty pages have an empty text. Pages without a host are one host.
    Rows that repeat a page are rows of the result, too, and count as one page of
    their host.
    """
    kind = pa.list_(pa.struct([("text", pa.string()), ("part", pa.int32()), ("element", pa.int32()), ("links", pa.bool_())]))

    @F.arrow_udf("struct<page: long, blocks: array<struct<text: string, part: int, element: int, links: boolean>>>")
    def read(hosts: pa.Array, html: pa.Array) -> pa.Array:
        blocks = [blocks_of(page or "") for page in html.to_pylist()]
        keys = [_page_key(host, _stream(page)) for host, page in zip(hosts.to_pylist(), blocks, strict=True)]
        return pa.StructArray.from_arrays([pa.array(keys, pa.int64()), pa.array([[b._asdict() for b in page] for page in blocks], kind)], ["page", "blocks"])

    @F.arrow_udf("string")
    def judge(blocks: pa.Array, gone: pa.Array) -> pa.Array:
        pages = ([Block(**b) for b in page] for page in blocks.to_pylist())
        return pa.array([main_text(page, runs or []) for page, runs in zip(pages, gone.to_pylist(), strict=True)], pa.string())

    # The lowest bits are for the bucket.
    host = F.xxhash64(host_of(F.col(url))).bitwiseAND(F.lit(-PARTS_OF_HOST).cast("long"))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.col(html).alias("html"))
    texts = pages.select("page_id", "url", read("host", "html").alias("read")).select("page_id", "url", "read.page", "read.blocks")
    # Few pages with boilerplate are broadcast, so that texts stay where they are.
    return texts.join(_repeated_runs(pages), "page", "left").select("page_id", "url", judge("blocks", "gone").alias("text"))
