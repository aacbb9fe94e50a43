"""Input tables shared by the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crustline.operators import cleaning
from crustline.operators.order_lines import build_order_lines
from crustline.reports.operations import order_facts
from crustline.sources.raw import read_table


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory of raw tables. Cleaning is lazy, so unused columns are pruned."""

    spark: SparkSession
    data_dir: str

    def raw(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return read_table(self.spark, self.data_dir, table)

    def items(self) -> DataFrame:
        """Return order items with standard cleaning, where a blank topping list nulls both."""
        return cleaning.clean_items(self.raw("customer_orders"))

    def lossless_items(self) -> DataFrame:
        """Return order items with each topping list cleaned independently."""
        return cleaning.clean_items_lossless(self.raw("customer_orders"))

    def deliveries(self) -> DataFrame:
        """Return cleaned delivery attempts."""
        return cleaning.clean_deliveries(self.raw("runner_orders"))

    def exact_deliveries(self) -> DataFrame:
        """Return cleaned delivery attempts, including the unrounded distance."""
        return cleaning.clean_deliveries_exact(self.raw("runner_orders"))

    def lines(self) -> DataFrame:
        """Return `items` with each order's counts of attempted and successful deliveries."""
        return build_order_lines(self.items(), self.deliveries())

    def lossless_lines(self) -> DataFrame:
        """Return the equivalent of `lines`, built from `lossless_items`."""
        return build_order_lines(self.lossless_items(), self.deliveries())

    def order_facts(self) -> DataFrame:
        """Return one row per order, with item aggregates and the delivery outcome."""
        return order_facts(self.lossless_items(), self.deliveries())
