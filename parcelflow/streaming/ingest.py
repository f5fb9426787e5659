"""Structured Streaming runners for the loads: arrivals, collection attempts, fact pages.

Every stream is checkpointed, so a stopped or crashed query resumes from its last
committed micro-batch. Loads are replacements, so replaying an uncommitted batch leaves
the same served tables; per-batch outputs are written to a folder named by the batch id
with overwrite, which makes them exactly-once as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import catalogue, facts, routing
from parcelflow.plans import fact_jobs, load_report
from parcelflow.plans.store import ServedStore
from parcelflow.session import materialize
from parcelflow.sources.tables import Tables

STATUS_SCHEMA = "event_id string, source string, action string, outcome string"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file or folder as a stream, with the schema taken from the files."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(hpath):
        # The file source watches folders; a one-file glob watches just this file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(
    df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None, output_mode: str = "append",
) -> None:
    """Run a stream over everything available now, then stop (``availableNow`` trigger)."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if sink is not None:
        query = writer.foreachBatch(sink).start()
    else:
        query = writer.format("parquet").option("path", path).start()
    query.awaitTermination()


def route_arrivals_stream(
    spark: SparkSession, arrivals_path: str, spec_dataset: DataFrame, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Route arrivals as they stream in (a stream-static join); returns the routed rows."""
    routed = routing.route_arrivals(read_stream(spark, arrivals_path, max_files_per_trigger), spec_dataset)
    run_to_end(routed, checkpoint, path=output)
    return spark.read.parquet(output)


class ArrivalIngest:
    """Run the right load once per arrival event as arrivals stream in.

    Per micro-batch: route the new rows, keep each event's first delivery, load all routed
    dataset sources of the batch together (and the metadata snapshot if named), extend the load
    report, then write one status row per event into the batch's own folder. A replayed batch
    re-runs idempotent loads and overwrites its statuses.

    The statuses are the stream's state per event. A later delivery of a reported event is
    dropped, unless it was received before the reported one: then it replaces that status, and
    its source is loaded. What the replaced delivery loaded stays served.
    """

    def __init__(self, spark: SparkSession, tables: Tables, store: ServedStore, status_path: str):
        self.spark = spark
        self.tables = tables
        self.store = store
        self.status_path = status_path.rstrip("/")

    def _first_statuses(self, except_epoch: int | None = None) -> DataFrame:
        """The status of each event's first delivery so far."""
        if not _exists(self.spark, self.status_path):
            return self.spark.createDataFrame([], f"{STATUS_SCHEMA}, received_at timestamp_ntz, arn string")
        done = self.spark.read.parquet(self.status_path)
        if except_epoch is not None:
            done = done.where(F.col("epoch") != F.lit(except_epoch))
        return routing.first_delivery(done.drop("epoch"))

    def statuses(self) -> DataFrame:
        return self._first_statuses().select("event_id", "source", "action", "outcome")

    def publish_statuses(self, statuses: DataFrame, epoch_id: int) -> None:
        statuses.write.mode("overwrite").parquet(f"{self.status_path}/epoch={epoch_id}")

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        routed = routing.route_arrivals(batch, self.tables.spec_dataset)
        delivery = F.struct("received_at", "arn")
        reported = self._first_statuses(except_epoch=epoch_id).select("event_id", delivery.alias("_reported"))
        first = routing.first_delivery(routed).join(reported, "event_id", "left")
        new = first.where(F.col("_reported").isNull() | (delivery < F.col("_reported")))
        new_events = materialize(new.select("event_id", "source", "action", "received_at", "arn"), "arrival-batch")
        failed = load_report.run_loads(self.store, self.tables, new_events, f"{self.status_path}#{epoch_id}")
        outcome = (
            F.when(F.col("action") == "dataset",
                   F.when(F.col("source").isin(failed), "failed").otherwise("loaded"))
            .when(F.col("action") == "metadata", "loaded")
            .otherwise("none")
        )
        self.publish_statuses(new_events.withColumn("outcome", outcome), epoch_id)

    def run(self, arrivals_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        run_to_end(read_stream(self.spark, arrivals_path, max_files_per_trigger), checkpoint, self.process_batch)
        return self.statuses()


class FreshnessStream:
    """Keep the served freshness table current from a stream of collection attempts.

    The stream keeps one aggregate per endpoint (its latest attempt) in Spark's state
    store and emits only endpoints that changed; each batch merges those into a small
    per-endpoint table and rebuilds the per-dataset rows from it and the static tables.
    A late row can only raise a maximum.
    """

    ATTEMPTS_DDL = "endpoint STRING, last_attempt STRING"

    def __init__(self, spark: SparkSession, tables: Tables, store: ServedStore):
        self.spark = spark
        self.tables = tables
        self.store = store
        store.ensure_table("endpoint_attempt", self.ATTEMPTS_DDL)
        store.ensure_table("dataset_collection", ", ".join(f"{c} STRING" for c in catalogue.FRESHNESS_COLUMNS))

    def process_batch(self, changed: DataFrame, epoch_id: int) -> None:
        current = self.store.read("endpoint_attempt")
        merged = current.unionByName(changed.select("endpoint", "last_attempt")).groupBy("endpoint").agg(
            F.max("last_attempt").alias("last_attempt")
        )
        self.store.replace_table("endpoint_attempt", merged)
        t = self.tables
        fresh = catalogue.freshness_from_attempts(
            t.resource, t.publisher_source, t.spec_dataset, self.store.read("endpoint_attempt")
        )
        self.store.replace_table("dataset_collection", fresh)

    def run(self, log_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = read_stream(self.spark, log_path, max_files_per_trigger)
        attempts = catalogue.collection_log_attempts(stream)
        run_to_end(attempts, checkpoint, self.process_batch, output_mode="update")
        return self.store.read("dataset_collection")


class FactPageStream:
    """Apply fact pages to the served fact table as fetched pages stream in.

    Each arriving page is parsed once: its chain metadata (url, next_url, fetch time) and
    its fact objects are stored in the batch's own folders (overwritten on replay). A page is
    applied once all earlier pages of its chain have arrived: known chains hand their next
    position on to the arriving pages, and other pages wait. Facts on newly placed pages are
    folded anew from all their applied objects, since an older chain may arrive after a newer
    one, and merged into the partitions of the fact table that hold them.

    ``continued`` is the pattern of page urls that continue a chain. When the stream is drained,
    pages that still wait for a page that never came are placed by their links alone, which gives
    exactly the batch sync's table.
    """

    ASSIGNMENT_DDL = "head_url STRING, position BIGINT, url STRING, head_fetched_at TIMESTAMP_NTZ, next_url STRING"

    def __init__(self, spark: SparkSession, tables: Tables, store: ServedStore, held_path: str, continued: str = "[?&]_next="):
        self.spark = spark
        self.tables = tables
        self.store = store
        self.meta_path = held_path.rstrip("/") + "/meta"
        self.objects_path = held_path.rstrip("/") + "/objects"
        self.continued = continued
        store.ensure_table("fact_chain_assignment", self.ASSIGNMENT_DDL)

    def _held(self, path: str, except_epoch: int | None = None) -> DataFrame | None:
        if not _exists(self.spark, path):
            return None
        held = self.spark.read.parquet(path)
        if except_epoch is not None:
            held = held.where(F.col("epoch") != F.lit(except_epoch))
        return held.drop("epoch")

    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        served = facts.synced_datasets(
            catalogue.dataset_catalogue(self.tables.spec_dataset, self.tables.dataset_theme)
        )
        pages = facts.distinct_pages(batch.join(served, "dataset", "left_semi"))
        earlier = self._held(self.meta_path, except_epoch=epoch_id)
        if earlier is not None:
            pages = pages.join(earlier.select("url"), "url", "left_anti")
        pages = materialize(pages, "arrived-pages")
        pages.select("url", "dataset", "fetched_at", "next_url").write.mode("overwrite").parquet(
            f"{self.meta_path}/epoch={epoch_id}"
        )
        facts.page_objects(pages).write.mode("overwrite").parquet(f"{self.objects_path}/epoch={epoch_id}")
        assigned = self.store.read("fact_chain_assignment")
        waiting = materialize(self._held(self.meta_path).join(assigned.select("url"), "url", "left_anti"), "waiting-pages")
        placed = materialize(facts.extend_chains(waiting, assigned, self.continued), "placed-pages")
        if not placed.isEmpty():
            self.apply(placed, assigned.unionByName(placed))

    def apply(self, placed: DataFrame, assigned: DataFrame) -> None:
        """Fold and merge the facts of newly placed pages, then keep all positions."""
        objects = self._held(self.objects_path)
        affected = objects.join(placed.select("url").distinct(), "url", "left_semi").select("fact").distinct()
        fact_jobs.merge_facts(
            self.store, facts.ordered_objects(objects.join(affected, "fact", "left_semi"), assigned.drop("next_url"))
        )
        self.store.replace_table("fact_chain_assignment", assigned)

    def finish(self) -> None:
        """Place all held pages by their links, and apply those whose position is new or another."""
        meta = self._held(self.meta_path)
        if meta is None:
            return
        links = meta.select("url", "next_url")
        assigned = materialize(facts.chain_assignments(meta).join(links, "url"), "fact-assignments")
        before = self.store.read("fact_chain_assignment")
        moved = assigned.join(before, ["head_url", "position", "url"], "left_anti")
        if not moved.isEmpty():
            self.apply(moved, assigned)

    def run(self, pages_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
        run_to_end(read_stream(self.spark, pages_path, max_files_per_trigger), checkpoint, self.process_batch)
        self.finish()
        return fact_jobs.served_facts(self.store)
