"""Incremental refresh of the order fact table from new order lines and delivery corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from crustline.operators.cleaning import clean_items_lossless
from crustline.operators.feeds import accepted_messages, rejected_messages
from crustline.operators.joins import disable_broadcast
from crustline.operators.profiling import union_all
from crustline.plans.inputs import Inputs
from crustline.plans.loading import open_order_log
from crustline.plans.updates import merge_updates, open_deliveries
from crustline.reports.operations import order_facts
from crustline.sources import files
from crustline.sources.concurrency import map_concurrently
from crustline.sources.database import Database
from crustline.sources.incremental import BatchLog, KeyedTable
from crustline.sources.raw import has_table
from crustline.sources.scratch import materialize

FACTS_TABLE = "current_order_facts"
# Including the date in the key allows partition pruning when reading a date range. If an order's
# date changes, the row under its old key is deleted.
FACT_KEY = ("order_id", "order_date")


def incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the order feed, delivery updates or both from ``data_dir`` to the order fact table.

    The first run bootstraps from ``customer_orders`` and ``runner_orders``; later runs need only a
    feed. The feeds are ingested into the stored order items and deliveries, then facts are
    recomputed for the affected orders only. An interrupted run is completed by the next one.
    """
    inputs = Inputs(spark, data_dir)
    database = Database(spark, output_dir)
    pizzas = open_order_log(database, data_dir)
    deliveries = open_deliveries(database, inputs)
    facts = _IncrementalFactTable(database, pizzas, deliveries)

    def ingest_order_feed(feed: DataFrame) -> None:
        rejected = rejected_messages(feed)
        quarantine = BatchLog(
            spark, database.path("rejected_messages"), rejected.schema
        )
        quarantine.append_unseen(rejected, "message_id")
        pizzas.append_unseen(feed, "message_id", accepted_messages)

    handlers = {
        "order_feed": ingest_order_feed,
        "runner_order_updates": lambda feed: merge_updates(database, deliveries, feed),
    }
    available_feeds = [name for name in handlers if has_table(spark, data_dir, name)]
    map_concurrently(
        spark, lambda name: handlers[name](inputs.raw(name)), available_feeds
    )
    facts.catch_up()
    return facts.table.read()


class _IncrementalFactTable:
    """The order fact table, with a checkpoint per batch recording the source offsets it covers."""

    def __init__(self, database: Database, pizzas: BatchLog, deliveries: KeyedTable):
        self.spark = database.spark
        self.path = database.path(FACTS_TABLE)
        self.pizzas, self.deliveries = pizzas, deliveries

        def bootstrap_facts() -> DataFrame:
            files.write_json_file(self.spark, self._note(0), self._position())
            return order_facts(clean_items_lossless(pizzas.read()), deliveries.read())

        self.table = KeyedTable.open_or_start(
            self.spark,
            self.path,
            FACT_KEY,
            bootstrap_facts,
            partition_by=["order_date"],
        )

    def catch_up(self) -> None:
        """Recompute and upsert the facts for orders in source batches since the last checkpoint."""
        last_batch = self.table.last_batch()
        committed = files.read_json_file(self.spark, self._note(last_batch))
        latest = self._position()
        if committed == latest:
            return
        pending = {
            source: range(committed[source] + 1, latest[source] + 1)
            for source in latest
        }
        corrections = map(self.deliveries.upserted_by, pending["updates"])
        increments = [self.pizzas.scan(pending["pizzas"]), *corrections]
        affected_ids = (
            union_all(df.select("order_id") for df in increments).dropna().distinct()
        )
        changes = self._changes(materialize(affected_ids, "touched-orders"))
        files.write_json_file(self.spark, self._note(last_batch + 1), latest)
        self.table.upsert(last_batch + 1, changes, deleted=isnull("pizza_count"))

    def _changes(self, affected_ids: DataFrame) -> DataFrame:
        """Return the recomputed facts, plus key-only tombstones for orders whose date changed."""
        items = clean_items_lossless(self.pizzas.look_up(affected_ids, "order_id"))
        facts = order_facts(items, self.deliveries.look_up(affected_ids, "order_id"))
        upserts = materialize(
            facts.join(disable_broadcast(affected_ids), "order_id", "left_semi"),
            "facts",
        )
        new_dates = disable_broadcast(
            upserts.select("order_id", col("order_date").alias("new_date"))
        )
        existing = self.table.look_up(affected_ids, "order_id").join(
            new_dates, "order_id"
        )
        tombstones = existing.filter(
            ~col("order_date").eqNullSafe(col("new_date"))
        ).select(*FACT_KEY)
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    def _position(self) -> dict[str, int]:
        return {
            "pizzas": self.pizzas.batches()[-1],
            "updates": self.deliveries.last_batch(),
        }

    def _note(self, batch: int) -> str:
        return f"{self.path}/_sources/{batch}.json"
