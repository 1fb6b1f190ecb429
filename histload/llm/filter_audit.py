"""What each of several document filters removes, in every order they can be applied in.

One pass notes which filters each document fails. How many documents fail the
same ones says all about any order, since such counts add up: a filter removes
those that fail it and none before it.

A filter on copies needs whole texts to be compared, but most texts are met only
once, and a counting Bloom filter tells most of those apart. Each text falls into
two of its slots, every task counts its own texts, and the counts are merged. A
text in a slot that was met once has no copy. Only the others are shuffled, to
find the smallest key of each text.
"""

from __future__ import annotations

import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histload.llm.bloom import SLOTS, bits_of, in_both, places, slots_for
from histload.llm.common import stored, text_or_empty

WHITE = r"[\x20\x09-\x0D]+"


def web_filters(text: str = "text") -> dict[str, Column]:
    """Conditions under which a text fails: too short (A), too repetitive (B), too many capitals (C) or odd signs (D)."""
    t = text_or_empty(text)
    words = F.array_remove(F.split(t, WHITE), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(t, F.lit("[A-Z]")) > 5 * F.char_length(t),
        "D": t.rlike("[#$%&*|]"),
    }


def maybe_repeated(hashes: DataFrame):
    """A function from a column of text hashes, as in ``hashes``, to whether the text may occur more than once."""
    slots = slots_for(hashes, SLOTS)
    counts = hashes.select(places("hash", slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("n"))
    return F.arrow_udf(in_both(hashes.sparkSession, bits_of(counts.where("n > 1"), slots), slots), "boolean")


def first_keys(docs: DataFrame, key: str, text: str, maybe) -> DataFrame:
    """The smallest ``key`` of each text that may occur more than once, with the text's ``hash``."""
    t = text_or_empty(text)
    rows = docs.select(F.col(f"`{key}`").alias("key"), t.alias("text"), F.xxhash64(t).alias("hash"))
    return rows.where("key is not null").where(maybe("hash")).groupBy("text").agg(F.min("key").alias("key"), F.first("hash").alias("hash")).drop("text")


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str = "E", key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Count what every filter removes for each value of ``part``, in all orders of the filters.

    ``filters`` names each filter's condition of failure by a letter; ``copies``
    is one more, failed by texts that a smaller key has too. ``labels`` marks
    keys as good (``quality`` = 1) or ``toxic`` (1); unmarked ones are neither.

    Returns for each part, ``filter_order`` and ``step`` (from 1): ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fail its filter, but were gone),
    ``unique_fails`` (fail no other), ``good_lost``, ``toxic_lost`` and
    ``shapley``, what its filter removes over all orders together. A null part
    counts as an empty string and a null text as empty. Rows with a null key are
    never copies, nor do they have any. An empty table has no parts.
    """
    failed = F.concat(*[F.when(F.coalesce(fails, F.lit(False)), letter).otherwise("") for letter, fails in filters.items()])
    noted = docs.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), F.xxhash64(text_or_empty(text)).alias("hash"), failed.alias("fails")
    )
    noted = stored(noted, "failed-filters")
    maybe = maybe_repeated(noted.select("hash"))
    firsts = first_keys(docs, key, text, maybe).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = noted.withColumn("maybe", maybe("hash")).join(firsts, ["key", "hash"], "left").join(marks, "key", "left")
    copied = F.col("maybe") & F.col("key").isNotNull() & F.col("first").isNull()
    counts = known.groupBy("part", F.concat("fails", F.when(copied, copies).otherwise("")).alias("fails")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )

    # From here on there is a row for each part and set of failed filters, and then one for each order and step.
    letters = [*filters, copies]
    orders = F.explode(F.array(*[F.lit("".join(o)) for o in permutations(letters)]))
    steps = counts.withColumn("filter_order", orders).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    steps = steps.withColumns({"own": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})
    fails, gone = F.contains("fails", "own"), F.expr("translate(fails, before, '') <> fails")
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Each filter that a document fails comes first among them in as many orders.
        F.sum(F.when(fails, F.col("n") * math.factorial(len(letters)) / F.char_length("fails")).otherwise(0)).cast("long").alias("shapley"),
    )
