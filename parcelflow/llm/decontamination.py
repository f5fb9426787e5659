"""Benchmark decontamination: exact containment of item windows by a prefix-filtered join.

A window is a run of consecutive item words. It stands in a document only if every one of its
shingles does, so joining its rarest shingle is enough to find all candidates; the shingles
around a candidate then decide. Everything is built-in column functions and joins on narrow
rows; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.text import ascii_lower, let
from parcelflow.session import materialize

SHINGLE = 3
# Values below this mark the one row by which every document is known, with or without shingles
# of an item. They are many, so that no task gets the rows of all documents.
_MARKS = 4096
# Item shingles up to this number (16 bytes each) are broadcast; more are joined by a shuffle,
# into which only document shingles go that pass a bit filter of fixed size.
BROADCAST_SHINGLES = 1_000_000
# The filter is a table of 1,024 arrays of 2,048 numbers with 64 bits each: 16 MB.
_ARRAYS, _NUMBERS, _BITS = 1024, 2048, 64


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order; null has none."""
    words = F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _shingles(hashes: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by their starts; sizes never share a hash but by chance."""

    def runs(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - size)
        found = F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(size)]))
        return F.when(F.size(h) >= size, found).otherwise(F.array().cast("array<bigint>"))

    return let(F.col(hashes), runs)


def item_windows(benchmark: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """Distinct (item, length, size, shingles) of all windows of all items."""
    hashed = benchmark.select(F.col(key).cast("string").alias("item"), word_hashes(F.col(text)).alias("_h"))
    sized = hashed.where(F.size("_h") > 0).withColumn("length", F.least(F.size("_h"), F.lit(words)))
    size = F.least(F.col("length"), F.lit(SHINGLE))
    shingles = F.when(size == 1, _shingles("_h", 1)).when(size == 2, _shingles("_h", 2)).otherwise(_shingles("_h", SHINGLE))
    starts = F.sequence(F.lit(1), F.size("_h") - F.col("length") + 1)
    placed = sized.withColumns({"size": size, "_s": shingles, "_starts": starts}).select(
        "item", "length", "size", "_s", F.explode("_starts").alias("_at")
    )
    return placed.select(
        "item", "length", "size", F.slice("_s", F.col("_at"), F.col("length") - F.col("size") + 1).alias("shingles")
    ).distinct()


def _filter_place(hashed: Column) -> tuple[Column, Column, Column]:
    """Array, number and bit of a hash in the filter."""
    rest = F.pmod(hashed, F.lit(_ARRAYS * _NUMBERS * _BITS))
    array, number = F.floor(rest / (_NUMBERS * _BITS)), F.floor(rest / _BITS) % _NUMBERS
    return array.cast("int"), number.cast("int"), (rest % _BITS).cast("int")


def bit_filter(hashes: DataFrame, column: str) -> DataFrame:
    """One row whose ``bits`` say which hashes may be in a table; its size is fixed.

    Every hash of the table passes. Of others, about one in 130 passes for each million distinct
    hashes in the table.
    """
    array, number, bit = _filter_place(F.col(column))
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    used = (
        hashes.select(array.alias("array"), number.alias("number"), bit.alias("bit"))
        .groupBy("array", "number")
        .agg(F.bit_or(one).alias("used"))
    )
    every = hashes.sparkSession.range(_ARRAYS * _NUMBERS).select(
        F.floor(F.col("id") / _NUMBERS).cast("int").alias("array"), (F.col("id") % _NUMBERS).cast("int").alias("number")
    )
    filled = every.join(used, ["array", "number"], "left").withColumn("used", F.coalesce("used", F.lit(0).cast("bigint")))
    arrays = filled.groupBy("array").agg(F.sort_array(F.collect_list(F.struct("number", "used")))["used"].alias("used"))
    return arrays.agg(F.sort_array(F.collect_list(F.struct("array", "used")))["used"].alias("bits"))


def may_contain(bits: Column, hashed: Column) -> Column:
    array, number, bit = _filter_place(hashed)
    return F.getbit(F.get(F.get(bits, array), number), bit) == 1


def find_windows(
    documents: DataFrame,
    benchmark: DataFrame,
    words: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: key, n_words, ``spans`` (start, length) of item words in it, and ``items``.

    Words are numbered from 0. An item with fewer than ``words`` words is one window; one
    without words is in no document. Spans may overlap; items are sorted as strings and
    distinct. Null texts have no words. Repeated rows give repeated results, rows that share a
    key but not a text are judged apart, and other columns are not read.
    """
    windows = materialize(item_windows(benchmark, words, item_key, item_text), "item-windows")
    distinct = windows.select("length", "size", "shingles").distinct()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())  # at most SHINGLE values
    wanted = windows.select(F.explode("shingles").alias("shingle")).distinct()
    wanted = wanted.union(documents.sparkSession.range(_MARKS)).distinct()
    small = wanted.count() <= BROADCAST_SHINGLES

    # One array holds the marker and the shingles of every size in turn.
    hashed = documents.select(
        F.col(key).alias("_key"), F.xxhash64(text).alias("_text"), word_hashes(F.col(text)).alias("_h")
    )
    mark = F.pmod(F.xxhash64("_key", "_text"), F.lit(_MARKS)).cast("bigint")
    every = F.concat(F.array(mark), *[_shingles("_h", s) for s in sizes])
    placed = hashed.select("_key", "_text", F.size("_h").alias("n_words"), F.posexplode(every).alias("_at", "shingle"))
    size, start, before = F.lit(0), F.lit(-1), F.lit(1)
    for s in sizes:
        own = F.col("_at") >= before
        size, start = F.when(own, s).otherwise(size), F.when(own, F.col("_at") - before).otherwise(start)
        before = before + F.greatest(F.col("n_words") - s + 1, F.lit(0))
    if small:
        wanted = F.broadcast(wanted)
    else:
        bits = materialize(bit_filter(wanted, "shingle"), "shingle-filter")
        placed = placed.join(F.broadcast(bits), may_contain(F.col("bits"), F.col("shingle")), "left_semi")
    found = materialize(
        placed.join(wanted, "shingle", "left_semi").select(
            "_key", "_text", "n_words", size.alias("size"), start.alias("start"), "shingle"
        ),
        "item-shingles",
    )
    known = found.where(F.col("size") == 0).select("_key", "_text", "n_words")
    shingles = found.where(F.col("size") > 0).distinct()

    # The rarest shingle of each window over all documents is its necessary prefix.
    seen = found.where(F.col("size") > 0).groupBy("shingle").agg(F.count(F.lit(1)).alias("_n"))
    ranked = (
        distinct.select("*", F.posexplode("shingles").alias("_offset", "shingle"))
        .join(seen, "shingle", "left")
        .groupBy("length", "size", "shingles")
        .agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_offset", "shingle")).alias("_rarest"))
        .where(F.col("_rarest.n") > 0)
        .select("length", F.col("size").alias("_size"), "shingles", "_rarest._offset", "_rarest.shingle")
    )
    near = (
        Window.partitionBy("_key", "_text", "size").orderBy("start").rangeBetween(-words, words)
    )
    around = shingles.withColumn("_near", F.collect_list(F.struct("start", "shingle")).over(near))
    begin = F.col("start") - F.col("_offset")
    in_place = F.filter(
        "_near", lambda s: (s["start"] >= begin) & (s["start"] <= begin + F.col("length") - F.col("size"))
    )["shingle"]
    matches = (
        around.join(ranked, "shingle")
        .where((F.col("size") == F.col("_size")) & (begin >= 0) & (begin + F.col("length") <= F.col("n_words")))
        .where(in_place == F.col("shingles"))
        .select("_key", "_text", begin.alias("start"), "length", "shingles")
    )
    hits = (
        matches.join(windows.select("item", "length", "shingles"), ["length", "shingles"])
        .groupBy("_key", "_text")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"),
            F.sort_array(F.collect_set("item")).alias("items"),
        )
        .withColumnsRenamed({"_key": "_k", "_text": "_t"})
    )
    joined = known.join(hits, F.col("_key").eqNullSafe(F.col("_k")) & (F.col("_text") == F.col("_t")), "left")
    return joined.select(
        F.col("_key").alias(key),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the sorted spans."""
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def add(acc: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        fresh = F.greatest(end - F.greatest(acc["end"], s["start"]), F.lit(0))
        return F.struct(F.greatest(acc["end"], end).alias("end"), (acc["n"] + fresh).alias("n"))

    return F.aggregate(spans, nothing, add, lambda acc: acc["n"])
