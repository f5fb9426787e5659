"""Fact pages: chain order, flattening, falsy normalisation and keyed upsert.

Pages of the fact API name their successor (``next_url``). Fetch order is rebuilt with
pointer jumping: each round doubles how far every page can see ahead, so a chain of L
pages needs about log2(L) joins rather than L, and no chain is ever gathered into one
task. The upsert is a single aggregation keyed on ``fact`` (last application wins per
supplied column) followed by one outer join with the existing table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from parcelflow.functions import json_values as J
from parcelflow.functions.sequence import sequence_number
from parcelflow.session import materialize

FACT_COLUMNS = [
    ("fact", "string"), ("entity", "bigint"), ("field", "string"), ("value", "string"),
    ("entry_date", "string"), ("start_date", "string"), ("end_date", "string"),
    ("reference_entity", "bigint"), ("priority", "bigint"),
]
FACT_NAMES = [c for c, _ in FACT_COLUMNS]


class FactSyncError(ValueError):
    """Fact pages that cannot be applied (missing supplied keys or a missing fact key)."""


def distinct_pages(fact_page: DataFrame) -> DataFrame:
    """One row per page url (rows with the same url are copies), body parsed once."""
    pages = fact_page.dropDuplicates(["url"])
    v = F.parse_json("body")
    return pages.select(
        "url",
        "dataset",
        "fetched_at",
        v.alias("_body"),
    ).select(
        "url",
        "dataset",
        "fetched_at",
        F.try_variant_get("_body", "$.next_url", "string").alias("next_url"),
        F.coalesce(F.try_variant_get("_body", "$.rows", "array<variant>"), F.array()).alias("_rows"),
        F.try_variant_get("_body", "$.filtered_table_rows_count", "bigint").alias("filtered_table_rows_count"),
    ).withColumn("rows", F.size("_rows").cast("bigint"))


def page_chains(pages: DataFrame) -> DataFrame:
    """(head_url, position, url) for every page reached from a chain head.

    A head is a page no page points to. Following stops when ``next_url`` is missing,
    names no page, or names a page already in the chain. Jump tables and the growing
    frontier are written to the work folder each round, which keeps plans small and
    lineage short.
    """
    nodes = pages.select("url", "next_url")
    known = nodes.select(F.col("url").alias("next_url"))
    succ = materialize(nodes.join(known.withColumn("_hit", F.lit(True)), "next_url", "left").select(
        "url", F.when(F.col("_hit"), F.col("next_url")).alias("succ")
    ), "page-jump")
    heads = nodes.join(nodes.where(F.col("next_url").isNotNull()).select(F.col("next_url").alias("url")), "url",
                       "left_anti").select(F.col("url").alias("head_url"))
    total = succ.count()
    rounds = max(1, math.ceil(math.log2(total + 2)))

    # jumps[k] maps each page to the page 2**k steps ahead (rows without one are dropped).
    jumps = [succ.where(F.col("succ").isNotNull())]
    for _ in range(1, rounds + 1):
        prev = jumps[-1]
        nxt = prev.alias("a").join(prev.alias("b"), F.col("a.succ") == F.col("b.url")).select(
            F.col("a.url").alias("url"), F.col("b.succ").alias("succ")
        )
        nxt = materialize(nxt, "page-jump")
        if nxt.limit(1).count() == 0:
            break
        jumps.append(nxt)

    reached = heads.select("head_url", F.col("head_url").alias("url"), F.lit(0).cast("bigint").alias("position"))
    for k in range(len(jumps) - 1, -1, -1):
        step = reached.join(jumps[k], "url").select(
            "head_url", F.col("succ").alias("url"), (F.col("position") + F.lit(2 ** k)).alias("position")
        )
        # A page that a cycle reaches again keeps its first position, so the frontier never
        # outgrows the result.
        first = reached.unionByName(step).groupBy("head_url", "url").agg(F.min("position").alias("position"))
        reached = materialize(first, "page-chain")
    return reached.select("head_url", "position", "url")


def chain_pages(pages: DataFrame) -> DataFrame:
    """Chain rows with each page's details and its chain head's fetch time.

    The short chain rows get their head's time first, so page bodies are joined once, by url.
    """
    return chain_assignments(pages).join(pages, "url")


def fact_page_chains(pages: DataFrame) -> DataFrame:
    return chain_pages(pages).select("head_url", "position", "url", "dataset", "rows", "next_url")


def fact_objects(chained: DataFrame, *kept: str) -> DataFrame:
    """One row per fact object in chain order, with normalised values, apply keys and the ``kept`` page columns.

    ``page_keys`` are the keys the page's first object carries: the columns every object
    of that page sets. ``_order`` sorts applications (chain, page, position in page).
    """
    objs = chained.select(
        "dataset",
        "head_url",
        "head_fetched_at",
        F.col("position").alias("page_position"),
        F.posexplode("_rows").alias("row_position", "_obj"),
        J.object_keys(F.col("_rows")[0]).alias("page_keys"),
        *kept,
    )
    return objs.select(
        "dataset",
        "head_url",
        "head_fetched_at",
        "page_position",
        F.col("row_position").cast("bigint").alias("row_position"),
        *[J.normalised("_obj", c, t).alias(c) for c, t in FACT_COLUMNS],
        J.object_keys("_obj").alias("supplied"),
        "page_keys",
        F.struct("head_fetched_at", "head_url", "page_position", "row_position").alias("_order"),
        *kept,
    )


def page_objects(pages: DataFrame) -> DataFrame:
    """Fact objects of each page, independent of chain order: parsed once per page.

    ``page_keys`` are the keys of the page's first object, the columns its objects set.
    """
    objs = pages.select(
        "url",
        F.posexplode("_rows").alias("row_position", "_obj"),
        J.object_keys(F.col("_rows")[0]).alias("page_keys"),
    )
    return objs.select(
        "url",
        F.col("row_position").cast("bigint").alias("row_position"),
        *[J.normalised("_obj", c, t).alias(c) for c, t in FACT_COLUMNS],
        J.object_keys("_obj").alias("supplied"),
        "page_keys",
    )


def ordered_objects(objects: DataFrame, assignments: DataFrame) -> DataFrame:
    """Attach chain order to page objects: ``assignments`` has head_url, position, url, head_fetched_at."""
    joined = objects.join(assignments, "url")
    return joined.select(
        "head_url", "head_fetched_at", F.col("position").alias("page_position"), "row_position",
        *FACT_NAMES, "supplied", "page_keys",
        F.struct("head_fetched_at", "head_url", F.col("position").alias("page_position"), "row_position").alias(
            "_order"
        ),
    )


def chain_assignments(meta: DataFrame) -> DataFrame:
    """(head_url, position, url, head_fetched_at) from page metadata (url, next_url, fetched_at)."""
    heads = meta.select(F.col("url").alias("head_url"), F.col("fetched_at").alias("head_fetched_at"))
    return page_chains(meta).join(heads, "head_url").select("head_url", "position", "url", "head_fetched_at")


def extend_chains(waiting: DataFrame, assigned: DataFrame, continued: str) -> DataFrame:
    """Positions of the ``waiting`` pages that all earlier pages of their chain have preceded.

    ``assigned`` has the columns of ``chain_assignments`` and ``next_url`` for the pages placed so
    far. Only waiting pages are linked with each other; each linked piece then takes its place
    from the chain end that names its first page, or begins a chain if its url does not match
    ``continued``, the pattern of urls that continue a chain. Other pages go on waiting.
    """
    pieces = page_chains(waiting).withColumnRenamed("head_url", "piece")
    ends = assigned.groupBy("head_url", "head_fetched_at").agg(F.max_by(F.struct("next_url", "position"), "position").alias("_end"))
    known = ends.select(
        F.col("_end.next_url").alias("piece"), "head_url", "head_fetched_at", (F.col("_end.position") + 1).alias("_offset")
    )
    first = waiting.where(~F.col("url").rlike(continued)).select(
        F.col("url").alias("piece"), F.col("url").alias("head_url"), F.col("fetched_at").alias("head_fetched_at"),
        F.lit(0).cast("bigint").alias("_offset"),
    )
    placed = pieces.join(known.where(F.col("piece").isNotNull()).unionByName(first), "piece")
    return placed.join(waiting.select("url", "next_url"), "url").select(
        "head_url", (F.col("position") + F.col("_offset")).alias("position"), "url", "head_fetched_at", "next_url"
    )


def fact_page_rows(pages: DataFrame) -> DataFrame:
    """Flattened fact objects with a dense ``apply_order`` over all chains.

    Pages are numbered by their row counts before their bodies are joined, so objects are never sorted.
    """
    placed = chain_assignments(pages).join(pages.select("url", "rows"), "url")
    numbered = sequence_number(placed, ["head_fetched_at", "head_url", "position"], "_last", weight="rows")
    first = numbered.select("url", "head_url", "head_fetched_at", "position", (F.col("_last") - F.col("rows")).alias("_before"))
    objects = fact_objects(first.join(pages, "url"), "_before")
    return objects.select(
        "dataset", "head_url", "page_position", "row_position",
        (F.col("_before") + F.col("row_position") + 1).alias("apply_order"), *FACT_NAMES, "supplied",
    )


def falsy_to_null_facts(pages: DataFrame) -> DataFrame:
    """One row per (page, object, key): whether the value is falsy and its text if not."""
    objs = pages.select("url", F.posexplode("_rows").alias("row_position", "_obj"))
    kv = objs.select(
        "url",
        F.col("row_position").cast("bigint").alias("row_position"),
        F.explode(F.try_variant_get("_obj", "$", "map<string,variant>")).alias("key_name", "_v"),
    )
    falsy = J.is_falsy("_v")
    return kv.select(
        "url", "row_position", "key_name", falsy.alias("is_falsy"),
        F.when(falsy, F.lit(None).cast("string")).otherwise(J.value_text("_v")).alias("value"),
    )


def _violation() -> "F.Column":
    return (F.size(F.array_except("page_keys", "supplied")) > 0) | F.col("fact").isNull()


def observe_applicability(objects: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts objects that cannot be applied, on the same pass."""
    observed = Observation("fact_applicability")
    return objects.observe(observed, F.count_if(_violation()).alias("bad")), observed


def raise_if_inapplicable(observed: Observation) -> None:
    bad = observed.get["bad"]
    if bad:
        raise FactSyncError(f"{bad} fact objects lack a key their page's first object carries, or a fact")


def check_applicable(objects: DataFrame) -> None:
    """Raise if an object lacks a key its page's first object carries, or has no fact."""
    bad = objects.where(_violation()).limit(1).collect()
    if bad:
        raise FactSyncError(f"fact object cannot be applied: {bad[0].asDict()}")


def latest_supplied(objects: DataFrame, keys: Sequence[str] = ("fact",)) -> DataFrame:
    """Per fact (or other ``keys``): for each column, the last supplied value wrapped as struct(v), or NULL.

    A column is set by an object when its page's first object carries the key; the
    wrapper distinguishes "set to NULL" from "never set".
    """
    aggs = [
        F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains("page_keys", c), F.col("_order"))).alias(c)
        for c in FACT_NAMES
        if c != "fact"
    ]
    return objects.groupBy(*keys).agg(*aggs)


def upsert_facts(target: DataFrame | None, objects: DataFrame) -> DataFrame:
    """Insert new facts and overwrite the supplied columns of known ones; delete nothing."""
    return apply_latest(target, latest_supplied(objects))


def apply_latest(target: DataFrame | None, latest: DataFrame) -> DataFrame:
    """Upsert with one row per fact, as ``latest_supplied`` returns them."""
    if target is None:
        return latest.select("fact", *[F.col(f"{c}.v").cast(t).alias(c) for c, t in FACT_COLUMNS if c != "fact"])
    merged = target.alias("t").join(latest.alias("n"), "fact", "full")
    cols = [
        F.when(F.col(f"n.{c}").isNotNull(), F.col(f"n.{c}.v")).otherwise(F.col(f"t.{c}")).cast(t).alias(c)
        for c, t in FACT_COLUMNS
        if c != "fact"
    ]
    return merged.select("fact", *cols)


def fact_changes(chained: DataFrame, objects: DataFrame) -> DataFrame:
    """What each chain changed in the fact table, one row per chain and changed fact.

    Chains are applied in their order to an empty table. Every chain's objects are first
    folded into one row per fact, so the window over a fact holds one row per chain.
    """
    folded = latest_supplied(objects, ["head_fetched_at", "head_url", "fact"])
    chains = Window.partitionBy("fact").orderBy("head_fetched_at", "head_url")
    so_far = chains.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    served = folded.select(
        "head_fetched_at", "head_url", "fact",
        F.struct(*[
            F.last(c, ignorenulls=True).over(so_far).getField("v").cast(t).alias(c) for c, t in FACT_COLUMNS if c != "fact"
        ]).alias("_after"),
    ).withColumn("_before", F.lag("_after").over(chains))
    changed = served.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_after")))
    first_pages = chained.where(F.col("position") == 0).select("head_url", "dataset")
    return changed.join(first_pages, "head_url").select(
        "head_url", F.col("head_fetched_at").alias("fetched_at"), "dataset", "fact",
        F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"), "_after.*",
    )


def synced_datasets(catalogue: DataFrame) -> DataFrame:
    """Datasets whose facts are synced: served in the catalogue with a collection."""
    return catalogue.where(F.col("collection").isNotNull()).select("dataset").distinct()


def fact_load_counts(chained: DataFrame, objects: DataFrame) -> DataFrame:
    """Per chain: pages, objects loaded, distinct facts and the API's reported row count."""
    per_chain = chained.groupBy("head_url").agg(
        F.count(F.lit(1)).cast("bigint").alias("pages"),
        F.sum("rows").cast("bigint").alias("loaded"),
        F.max_by("filtered_table_rows_count", F.when(F.col("rows") > 0, F.col("position"))).alias("expected"),
        F.max_by("dataset", F.when(F.col("position") == 0, F.lit(1))).alias("dataset"),
    )
    distinct = objects.where(F.col("fact").isNotNull()).groupBy("head_url", "fact").agg(F.lit(1).alias("_x"))
    distinct = distinct.groupBy("head_url").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_facts"))
    return per_chain.join(distinct, "head_url", "left").select(
        "dataset", "head_url", "pages", "loaded",
        F.coalesce("distinct_facts", F.lit(0).cast("bigint")).alias("distinct_facts"),
        F.col("expected").cast("bigint"),
    )
