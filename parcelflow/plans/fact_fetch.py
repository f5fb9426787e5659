"""Fetch fact pages chain by chain and carry on where a request failed.

Every page names the next one, so a chain can only be fetched in sequence; different chains are
fetched side by side. The position of each chain, the url that it asks for next, is kept in a stored
table with the pages received so far. A round asks for the next page of every open chain. A request
that fails leaves its chain where it was: a later round, or a later run after a crash, asks for that
page again and for none before it.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.operators import facts
from parcelflow.plans.fact_jobs import merge_facts
from parcelflow.plans.store import ServedStore
from parcelflow.session import materialize
from parcelflow.sources.shipping import ship_package

POSITION_DDL = (
    "head_url STRING, dataset STRING, position BIGINT, next_url STRING, requests BIGINT, failures BIGINT"
)
PAGE_DDL = "head_url STRING, position BIGINT, url STRING, dataset STRING, fetched_at TIMESTAMP_NTZ, body STRING"

# Takes the wanted pages (head_url, dataset, position, url) and returns the answers: url, fetched_at, body.
# A page that does not exist has no body; a request that failed has no answer.
Request = Callable[[DataFrame], DataFrame]


def request_pages(wanted: DataFrame, timeout: float = 60) -> DataFrame:
    """Ask the fact API for each url."""
    ship_package(wanted.sparkSession)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (u for batch in batches for u in batch["url"].to_pylist()):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as response:
                    body = response.read().decode("utf-8")
            except urllib.error.HTTPError as error:
                if error.code != 404:
                    continue
                body = None
            except OSError:
                continue  # asked for again in the next round
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pa.record_batch([pa.array([url]), pa.array([now], pa.timestamp("us")), pa.array([body], pa.string())], ["url", "fetched_at", "body"])

    spread = wanted.select("url").repartition(max(1, wanted.sparkSession.sparkContext.defaultParallelism), "url")
    return spread.mapInArrow(fetch, "url string, fetched_at timestamp_ntz, body string")


def start_chains(store: ServedStore, starts: DataFrame) -> None:
    """Add chains (``dataset`` and first ``url``) that the stored positions do not hold yet."""
    store.ensure_table("fact_fetch", POSITION_DDL)
    store.ensure_table("fetched_page", PAGE_DDL)
    known = store.read("fact_fetch").select("head_url")
    zero = F.lit(0).cast("bigint")
    new = starts.select(F.col("url").alias("head_url"), "dataset").distinct().join(known, "head_url", "left_anti").select(
        "head_url", "dataset", zero.alias("position"), F.col("head_url").alias("next_url"), zero.alias("requests"), zero.alias("failures")
    )
    new.write.insertInto(store.name("fact_fetch"))


def stored_among(store: ServedStore, asked: DataFrame) -> DataFrame:
    """Those of ``asked`` (head_url and url, one row for each open chain) whose page is stored.

    They are sent to the stored pages, so a round moves no more for all the pages before it.
    """
    keys = ["head_url", "url"]
    return store.read("fetched_page").select(*keys).join(F.broadcast(asked.select(*keys)), keys, "left_semi")


def fetch_round(store: ServedStore, request: Request) -> bool:
    """Ask for the next page of every open chain once; returns whether there was one to ask for.

    Pages are stored before positions move, so a crash in between repeats one request and stores
    no page twice. A ``next_url`` that names no page, or one of its own chain, ends the chain and
    does not count as a request.
    """
    positions = store.read("fact_fetch")
    wanted = positions.where(F.col("next_url").isNotNull()).select(
        "head_url", "dataset", "position", F.col("next_url").alias("url")
    )
    if wanted.isEmpty():
        return False
    got = materialize(F.broadcast(wanted).join(request(wanted), "url"), "fetched-round")
    got.where(F.col("body").isNotNull()).join(F.broadcast(stored_among(store, got)), ["head_url", "url"], "left_anti").select(
        "head_url", "position", "url", "dataset", "fetched_at", "body"
    ).write.insertInto(store.name("fetched_page"))

    named = got.select("head_url", F.try_variant_get(F.parse_json("body"), "$.next_url", "string").alias("_next"), F.col("body").isNotNull().alias("_exists"))
    seen = stored_among(store, named.select("head_url", F.col("_next").alias("url"))).select(
        "head_url", F.col("url").alias("_next"), F.lit(True).alias("_seen")
    )
    follows = named.join(F.broadcast(seen), ["head_url", "_next"], "left").select(
        "head_url", F.when(F.col("_seen").isNull() & (F.col("_next") != ""), F.col("_next")).alias("_next"), "_exists"
    )
    answered, received = F.col("_exists").isNotNull(), F.coalesce("_exists", F.lit(False))
    asked = F.col("next_url").isNotNull() & F.coalesce("_exists", F.lit(True))
    moved = positions.join(follows, "head_url", "left").select(
        "head_url", "dataset",
        (F.col("position") + received.cast("bigint")).alias("position"),
        F.when(answered, F.col("_next")).otherwise(F.col("next_url")).alias("next_url"),
        (F.col("requests") + asked.cast("bigint")).alias("requests"),
        F.when(answered, 0).otherwise(F.col("failures") + asked.cast("bigint")).cast("bigint").alias("failures"),
    )
    store.replace_table("fact_fetch", moved)
    return True


def fetch_facts(store: ServedStore, starts: DataFrame, request: Request = request_pages, attempts: int = 5) -> DataFrame:
    """Fetch all chains to their end, upsert their facts, and return a row for each chain.

    ``starts`` has the dataset and first url of each chain. Raises if a page fails ``attempts``
    times in a row; the positions stay, and the next call resumes there. Returned are the pages
    received, all requests, and the fact objects on the pages.
    """
    start_chains(store, starts)
    while fetch_round(store, request):
        stuck = store.read("fact_fetch").where(F.col("failures") >= attempts).select("next_url").first()
        if stuck:
            raise ConnectionError(f"{stuck.next_url} could not be fetched in {attempts} attempts")
    pages = store.read("fetched_page")
    chains = facts.distinct_pages(pages.select("url", "dataset", "fetched_at", "body"))
    placed = pages.select("head_url", "position", "url").join(
        pages.where("position = 0").select("head_url", F.col("fetched_at").alias("head_fetched_at")), "head_url"
    )
    chained = materialize(placed.join(chains, "url"), "fetched-chains")
    merge_facts(store, facts.fact_objects(chained))
    objects = chained.groupBy("head_url").agg(F.sum("rows").alias("objects"))
    return store.read("fact_fetch").join(objects, "head_url", "left").select(
        "dataset", "head_url", F.col("position").alias("pages"), "requests", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")
    )
