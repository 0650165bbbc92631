"""Audit how filters interact: what each removes in every order, and its fair share.

Filters that run one after another overlap, so what one removes depends on
those before it. A coalition is a set of filters; its worth is the number of
documents that fail at least one of them. Documents are first counted by the set
of filters they fail, so all that follows works on at most ``2 ** filters`` counts
per part.

The Hart-Mas-Colell potential of a coalition is the mean, over its members, of
its worth plus the potentials without one member: a recursion over the coalitions
from small to large. A filter's Shapley value is the grand coalition's potential
minus the potential without that filter. Potentials are kept multiplied by the
factorial of the coalition's size, which makes them whole numbers. What a step of
an order removes is the difference of two coalitions' worths.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most filters that orders can be listed for; nine have 362,880 orders.
MOST_FILTERS = 9


def failed_filters(failures: Sequence[Column]) -> Column:
    """The filters that a document fails as one number, a bit for each; null counts as passing."""
    bits = [F.when(failure, F.lit(1 << i)).otherwise(F.lit(0)) for i, failure in enumerate(failures)]
    return sum(bits[1:], bits[0])


def coalitions(counted: DataFrame, filters: int, measures: Sequence[str], part: str = "part") -> DataFrame:
    """Per part and measure, an array of the total over documents that fail any filter of each coalition.

    ``counted`` has columns ``part``, ``failed`` (a bit for each filter) and the measures.
    """
    each = counted.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    worth = each.groupBy(part, "coalition").agg(*(F.sum(F.when(hit, F.col(m)).otherwise(0)).alias(m) for m in measures))
    whole = worth.groupBy(part).agg(F.sort_array(F.collect_list(F.struct("coalition", *measures))).alias("worths"))
    return whole.select(part, *(F.col(f"worths.{m}").alias(m) for m in measures))


def potentials(worth: Column, filters: int) -> Column:
    """Array of each coalition's potential times the factorial of its size, from the array of worths."""
    factorials = F.array(*(F.lit(factorial(n)) for n in range(filters)))

    def add(known: Column, coalition: Column) -> Column:
        bits = F.array(*(F.lit(1 << i) for i in range(filters)))
        members = F.filter(bits, lambda bit: coalition.bitwiseAND(bit) != 0)
        without = F.aggregate(members, F.lit(0).cast("long"), lambda total, bit: total + known[coalition - bit])
        own = worth[coalition] * factorials[F.size(members) - 1]
        return F.concat(known, F.array(own + without))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), add)


def audit(counted: DataFrame, names: Sequence[str], documents: str = "documents", others: Sequence[str] = ()) -> DataFrame:
    """One row per part, order of the filters and step, for documents counted by ``part`` and ``failed``.

    Columns: ``part``, ``filter_order`` (names joined), ``step`` from 1, and for
    the step's filter: ``kept`` after it, ``removed`` by it, ``redundant`` (fail
    it but went earlier), ``unique_fails`` (fail it alone), ``<other>_lost`` for
    each of the measures ``others``, and ``shapley``, what it removes summed over
    all orders. Parts without documents have no rows.
    """
    count = len(names)
    if not 1 <= count <= MOST_FILTERS:
        raise ValueError(f"orders can be listed for 1 to {MOST_FILTERS} filters, got {count}")
    everything = (1 << count) - 1
    totals = counted.groupBy("part").agg(F.sum(documents).alias("total"))
    worths = coalitions(counted, count, [documents, *others]).join(F.broadcast(totals), "part")
    worths = worths.withColumn("potential", potentials(F.col(documents), count))
    # Orders as text, one digit a filter, so that the plan stays small.
    orders = F.split(F.lit(" ".join("".join(map(str, p)) for p in permutations(range(count)))), " ")
    steps = worths.withColumn("order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(count))))
    places = F.transform(F.sequence(F.lit(1), F.lit(count)), lambda at: F.substring("order", at, F.lit(1)).cast("int"))
    steps = steps.withColumn("places", places)
    bits = F.transform("places", lambda place: F.element_at(F.array(*(F.lit(1 << i) for i in range(count))), place + 1))
    steps = steps.withColumn("bits", bits).withColumn("bit", F.element_at("bits", F.col("step")))
    after = F.aggregate(F.slice("bits", F.lit(1), F.col("step")), F.lit(0), lambda total, bit: total + bit)
    steps = steps.withColumn("after", after)
    worth = F.col(documents)
    removed = lambda measure: F.col(measure)[F.col("after")] - F.col(measure)[F.col("after") - F.col("bit")]
    label = F.array_join(F.transform("places", lambda place: F.element_at(F.array(*map(F.lit, names)), place + 1)), "")
    shapley = F.col("potential")[everything] - count * F.col("potential")[F.lit(everything) - F.col("bit")]
    return steps.select(
        "part", label.alias("filter_order"), "step",
        (F.col("total") - worth[F.col("after")]).alias("kept"),
        removed(documents).alias("removed"),
        (worth[F.col("bit")] - removed(documents)).alias("redundant"),
        (worth[everything] - worth[F.lit(everything) - F.col("bit")]).alias("unique_fails"),
        *(removed(other).alias(f"{other}_lost") for other in others),
        shapley.alias("shapley"),
    )


def text_failures(text: Column) -> list[Column]:
    """Few words, repeated words, many capitals and markup characters: whether a text (null: empty) fails each."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals.cast("long") > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def counted_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language; null: empty) and ``failed`` filters, with those labelled ``good`` and ``toxic``.

    To the filters of ``text_failures`` comes a fifth: the text equals that of a
    document with a smaller id. Of copies only the first is free of it; rows that
    repeat that id are, too. Rows without an id are nobody's copy. A document
    counts as good or toxic if any of its labels says so.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    read = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        failed_filters(text_failures(F.col("text"))).alias("failed"),
    )
    marked = read.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # Copies are counted before they meet, so a text may be that of any share of all documents.
    rows = marked.groupBy("doc_id", "digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    has_id = F.col("doc_id").isNotNull()
    kinds = rows.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"), F.sum(F.when(has_id, 0).otherwise(F.col("n"))).alias("without_id"),
        F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("first"),
    )
    firsts = kinds.groupBy("digest").agg(
        F.collect_list(F.struct("part", "failed", "good", "toxic", "n", "without_id", "first")).alias("kinds"), F.min("first.doc_id").alias("first_id")
    )
    each = firsts.select("first_id", F.inline("kinds"))
    own = F.col("without_id") + F.when(F.col("first.doc_id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    copy = F.lit(1 << len(text_failures(F.lit(""))))
    both = F.array(F.struct(F.col("failed"), own.alias("documents")), F.struct((F.col("failed") + copy).alias("failed"), (F.col("n") - own).alias("documents")))
    split = each.select("part", "good", "toxic", F.explode(both).alias("at")).select("part", "good", "toxic", "at.*").where("documents > 0")
    return split.groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * F.col("good")).alias("good"), F.sum(F.col("documents") * F.col("toxic")).alias("toxic")
    )
