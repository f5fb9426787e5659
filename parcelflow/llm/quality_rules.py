"""Quality rules whose cutoffs come with a guarantee.

Each rule looks at one property of a text and gives points for values that are more common among
labelled bad documents than among all documents. Documents whose points add up to more than a
cutoff are rejected. Labelled good documents take no part in setting the points, beyond being
documents like all others; they are held out for the cutoffs. The exact binomial distribution
says how many of a language's labelled good documents may lie above its cutoff while, with the
chosen confidence over all languages together, no more than the allowed share of its good
documents is rejected. One cutoff for all rules needs far fewer labels than one for each.
Everything is built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm.text import let
from parcelflow.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Rule values are whole thousandths up to this bound.
TOP = 10_000
# Values of a rule are counted in steps that grow with the value, four for each doubling.
STEPS = math.floor(4 * math.log2(1 + TOP)) + 1
# Steps that hold a smaller share of the documents than this hardly give points.
RARE = 0.01

LANGUAGES = ("en", "de", "fr", "es")
# The stratum of all documents together; its cutoff serves strata with too few labels.
POOLED = "all"


def repeated_words(words: Column) -> Column:
    """How many words lie in windows that stand twice or more among ``words``."""

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[h[i + k] for k in range(WINDOW)]))

    def places(sorted_windows: Column) -> Column:
        """Starts of the windows whose neighbour in sorted order is equal."""

        def start(x: Column, i: Column) -> Column:
            before, after = F.get(sorted_windows, i - 1), F.get(sorted_windows, i + 1)
            return F.when((before["h"] == x["h"]) | (after["h"] == x["h"]), x["i"])

        return F.sort_array(F.filter(F.transform(sorted_windows, start), lambda i: i.isNotNull()))

    def cover(starts: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

        def add(acc: Column, i: Column) -> Column:
            fresh = i + WINDOW - F.greatest(acc["end"], i)
            return F.struct((i + WINDOW).alias("end"), (acc["n"] + fresh).alias("n"))

        return F.aggregate(starts, nothing, add, lambda acc: acc["n"])

    def count(w: Column) -> Column:
        # Most texts repeat no window; only the others have their windows sorted.
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) < F.size(w), let(ordered, lambda s: cover(places(s))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    repeated = let(hashes, lambda h: F.when(F.size(h) > WINDOW, let(windows(h), count)))
    return F.coalesce(repeated, F.lit(0).cast("bigint"))


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line statistics of whole texts; the text itself is not kept.

    Words are runs of characters other than ASCII white space. n_repeat_words counts words in
    five-word windows that stand twice or more in the text; windows are compared by 64-bit
    hashes. Null texts have no words. Existing columns with the added names are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
    keep = [c for c in documents.columns if c not in added and c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        *keep,
        F.filter(F.split(body, SPACES, -1), lambda w: w != "").alias("_words"),
        F.filter(F.split(body, "\n", -1), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]"))).alias("_lines"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )
    return split.select(
        *keep,
        "n_symbols",
        "n_capitals",
        F.size("_words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    """What the rules with learned points look at, in thousandths."""

    def share(part: Column, whole: Column) -> Column:
        return F.least(F.lit(TOP), F.coalesce(F.try_divide(1000 * part, whole), F.lit(0)).cast("int"))

    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": share(F.col("n_symbols"), words),
        "capitals": share(F.col("n_capitals"), chars),
        "repeated lines": share(F.col("n_dup_lines") * 10, words),
        "repeated words": share(F.col("n_repeat_words"), words),
        "word length": share(chars, words * 10),
    }


def allowed_above(n: Column, risk: float, doubt: float) -> Column:
    """Most of ``n`` good rows that may lie above a cutoff: the largest k with P(Bin(n, risk) <= k) <= doubt.

    Null if even k = 0 leaves more doubt, that is with too few rows. Sums run over logarithms.
    """
    odds = math.log(risk / (1 - risk))
    start = F.struct(
        (n * math.log1p(-risk)).alias("term"), (n * math.log1p(-risk)).alias("total"), F.lit(-1).cast("bigint").alias("k")
    )

    def step(acc: Column, i: Column) -> Column:
        # ``total`` is log P(Bin <= i - 1); k is the last count that stayed below the doubt.
        within = acc["total"] <= math.log(doubt)
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(acc["total"], term), F.least(acc["total"], term)
        return F.struct(
            term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"),
            F.when(within, i - 1).otherwise(acc["k"]).alias("k"),
        )

    # The doubt is below one half, so k is below the mean n * risk.
    counts = F.sequence(F.lit(1).cast("bigint"), F.ceil(n * risk) + 1)
    return F.aggregate(counts, start, step, lambda acc: F.when(acc["k"] >= 0, acc["k"]))


def _steps(rules: Mapping[str, Column]) -> Column:
    """(rule, step) of a document for every rule."""
    return F.array(*[F.struct(F.lit(r).alias("rule"), _step(v).alias("step")) for r, v in rules.items()])


def _step(value: Column) -> Column:
    return F.floor(4 * F.log2(1 + value)).cast("int")


def learn_points(documents: DataFrame, bad: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row with an array of points for each rule, indexed by the step of its value.

    A step's points are the logarithm of its share of the ``bad`` documents over its share of all
    ``documents``, both raised by ``RARE``, so that they mean the same however many documents or
    labels there are. Without bad documents every step has no points.
    """

    def shares(rows: DataFrame, name: str) -> DataFrame:
        counted = rows.select(F.inline(_steps(rules))).groupBy("rule", "step").agg(F.count(F.lit(1)).alias("n"))
        # At most STEPS rows for each rule.
        return counted.select("rule", "step", (F.col("n") / F.sum("n").over(Window.partitionBy("rule"))).alias(name))

    both = shares(documents, "all").join(shares(bad, "bad").withColumn("known", F.lit(True)), ["rule", "step"], "full")
    some = F.coalesce(F.max("known").over(Window.partitionBy("rule")), F.lit(False))
    ratio = (F.coalesce("bad", F.lit(0.0)) + RARE) / (F.coalesce("all", F.lit(0.0)) + RARE)
    points = both.select("rule", "step", F.when(some, F.log(ratio)).otherwise(0.0).alias("points"))

    def by_step(rule: str) -> Column:
        own = F.when(F.col("rule") == rule, F.struct("step", "points"))
        return F.map_from_entries(F.collect_list(own)).alias(rule)

    def dense(rule: str) -> Column:
        numbers = F.sequence(F.lit(0), F.lit(STEPS - 1))
        return F.transform(numbers, lambda i: F.coalesce(F.try_element_at(F.col(f"`{rule}`"), i), F.lit(0.0))).alias(rule)

    return points.agg(*map(by_step, rules)).select(F.struct(*map(dense, rules)).alias("_points"))


def add_points(documents: DataFrame, points: DataFrame, rules: Mapping[str, Column], name: str) -> DataFrame:
    """Add the sum of a document's points over all rules, in whole hundredths."""
    total = sum((F.get(F.col("_points")[rule], _step(value)) for rule, value in rules.items()), F.lit(0.0))
    # One row of STEPS numbers for each rule.
    return documents.crossJoin(F.broadcast(points)).withColumn(name, F.round(100 * total).cast("int")).drop("_points")


def select_cutoffs(
    labelled: DataFrame,
    stratum: Column,
    n_strata: int,
    value: Column,
    risk: float = 0.01,
    doubt: float = 0.05,
    keep_power: float = 0.98,
    least_power: float = 0.02,
) -> DataFrame:
    """(stratum, cutoff) of whole-numbered values, from rows with a label ``quality`` (1 good, 0 bad).

    ``risk`` is the share of a stratum's good documents that may lie above its cutoff; it holds
    for every stratum at once with probability 1 - ``doubt``. Among cutoffs that keep the
    guarantee, the highest is taken that still rejects ``keep_power`` of the bad documents the
    lowest would reject. The cutoff is null where it would reject under ``least_power`` of the
    bad. Strata with too few labelled good documents are left out.
    """
    counted = (
        labelled.where(F.col("quality").isin(0, 1))
        .groupBy(stratum.alias("stratum"), value.alias("value"))
        .agg(F.sum(F.col("quality").cast("bigint")).alias("good"), F.sum((1 - F.col("quality")).cast("bigint")).alias("bad"))
    )
    group = Window.partitionBy("stratum")
    above = group.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    steps = counted.select(
        "stratum", "value",
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_above"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_above"),
        F.sum("good").over(group).alias("n_good"),
        F.sum("bad").over(group).alias("n_bad"),
    )
    totals = steps.select("stratum", "n_good").distinct()
    limits = totals.select("stratum", allowed_above(F.col("n_good"), risk, doubt / n_strata).alias("allowed"))
    valid = steps.join(limits, "stratum").where(F.col("good_above") <= F.col("allowed"))
    most = valid.withColumn("_most", F.max("bad_above").over(group))
    useful = (F.col("_most") > 0) & (F.col("_most") >= least_power * F.col("n_bad"))
    chosen = F.when(useful & (F.col("bad_above") >= keep_power * F.col("_most")), F.col("value"))
    return most.groupBy("stratum").agg(F.max(chosen).alias("cutoff"))


def language_stratum(lang: Column, languages: Sequence[str] = LANGUAGES) -> Column:
    """One stratum for each listed language, and one for all other and missing ones."""
    return F.when(lang.isin(*languages), lang).otherwise("other")


def apply_cutoffs(statistics: DataFrame, cutoffs: DataFrame, stratum: Column, value: Column) -> DataFrame:
    """Add ``base_failed`` and ``kept``; a document goes if the base rule or its stratum's cutoff rejects it.

    Strata that ``cutoffs`` leaves out are judged by the cutoff of the stratum ``POOLED``.
    """
    # One row with a cutoff for each stratum.
    table = cutoffs.agg(F.map_from_entries(F.collect_list(F.struct("stratum", "cutoff"))).alias("_cutoffs"))
    own = F.when(F.map_contains_key("_cutoffs", stratum), stratum).otherwise(POOLED)
    rejected = F.coalesce(value > F.try_element_at("_cutoffs", own), F.lit(False))
    failed = base_failed()
    joined = statistics.crossJoin(F.broadcast(table))
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~rejected}).drop("_cutoffs")


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and ``kept`` of every document, with rules learned from ``labels``.

    ``documents`` has doc_id, text and lang; other columns pass through, except those with the
    names of added ones. ``labels`` has doc_id and quality. Rows without a label take no part in
    choosing cutoffs. A language needs 477 labelled good documents that pass the base rule for a
    cutoff of its own. Those with fewer get the one learned over all languages together, whose
    guarantee holds for the documents of all languages together and not for each one. If even
    all labels together are too few for the guarantee, only the base rule rejects.
    """
    statistics = materialize(text_statistics(documents), "text-statistics")
    rules, stratum = rule_values(), language_stratum(F.col("lang"))
    passed = statistics.where(~base_failed())
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    known = known.select("doc_id", F.col("quality").alias("_quality")).distinct()
    read = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    learned = materialize(
        passed.join(known, "doc_id").select(stratum.alias("stratum"), F.col("_quality").alias("quality"), *read),
        "labelled-statistics",
    )
    points = materialize(learn_points(passed, learned.where("quality = 0"), rules), "rule-points")
    # Every row counts in its own stratum and in the pooled one.
    twice = add_points(learned, points, rules, "_sum").withColumn("stratum", F.explode(F.array("stratum", F.lit(POOLED))))
    cutoffs = select_cutoffs(twice, F.col("stratum"), len(LANGUAGES) + 2, F.col("_sum"))
    judged = apply_cutoffs(add_points(statistics, points, rules, "_sum"), cutoffs, stratum, F.col("_sum"))
    return judged.drop("_sum")
