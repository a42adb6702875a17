"""Totals over one message per order, kept current by differences.

A plain streaming sum counts every message. Here only one message of each order counts,
its first or its latest, and which one that is can change as messages arrive. So each
micro-batch looks up what its orders counted for so far, and writes how much every key
gains or loses. Readers add up these changes. A replayed batch reads only earlier batches
and writes the same changes again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import district, exact_amount, local_date
from orderflow.functions.decoding import local_text_time
from orderflow.operators import detail, documents
from orderflow.sinks.tables import BatchTable

AMOUNTS = ["total_food_price", "total_delivery_charge"]
_READ = ["delivery_id", "delivery_date", "food_category", "food_price", "delivery_destination", "destination_lat", "destination_lon", "delivery_charge"]


def _cell(coordinate: str) -> Column:
    """A coordinate rounded down to two decimals, from its shortest decimal text."""
    return F.floor(F.col(coordinate).try_cast("decimal(38,30)"), F.lit(2)).cast("decimal(6,2)")


@dataclass
class ChosenTotals:
    """Count and exact amounts per key over one message of each order.

    With ``latest`` an order's latest message counts, in place of its row in the stored
    content; else its first message, and none if the order is stored already.
    """

    path: str
    keys: dict[str, Column]
    count: str
    latest: bool
    complete_keys: bool

    def _shares(self, rows: DataFrame, sign: int) -> DataFrame:
        """What each of the rows counts for. Amounts that aren't finite count 0."""
        amount = lambda c: F.coalesce(exact_amount(c), F.lit(0)).cast("decimal(38,6)") * sign
        shares = rows.select(
            *[key.alias(name) for name, key in self.keys.items()],
            F.lit(sign).cast("long").alias(self.count),
            *[amount(c).cast("decimal(38,6)").alias(total) for c, total in zip(("food_price", "delivery_charge"), AMOUNTS)],
        )
        return shares.dropna(subset=list(self.keys)) if self.complete_keys else shares

    def _summed(self, shares: DataFrame) -> DataFrame:
        totals = [F.sum(c).cast("decimal(38,6)").alias(c) for c in AMOUNTS]
        return shares.groupBy(*self.keys).agg(F.sum(self.count).alias(self.count), *totals)

    def _tables(self, orders: DataFrame, stored: DataFrame) -> tuple[BatchTable, BatchTable, BatchTable]:
        candidates = detail.message_candidates(orders.limit(0), latest=self.latest)
        changes = self._summed(self._shares(stored.limit(0), 1))
        parts = (("candidates", candidates), ("changes", changes), ("stored", stored))
        return tuple(BatchTable(os.path.join(self.path, name), rows.schema) for name, rows in parts)

    def create(self, orders: DataFrame, stored: DataFrame) -> None:
        """Creates the tables if absent. ``orders`` gives the type of decoded messages,
        ``stored`` is the content before the first one."""
        spark, stored = orders.sparkSession, stored.select(*_READ)
        candidates, changes, held = self._tables(orders, stored)
        candidates.create(spark)
        held.create(spark, stored)
        changes.create(spark, self._summed(self._shares(stored, 1)))

    def write(self, orders: DataFrame, batch_id: int, stored: DataFrame) -> None:
        """Takes in a batch of decoded messages."""
        spark = orders.sparkSession
        candidates, changes, held = self._tables(orders, stored.select(*_READ))
        candidates.write_batch(detail.message_candidates(orders, latest=self.latest), batch_id)
        new = candidates.batch(spark, batch_id)
        ids = new.select("delivery_id")
        earlier = candidates.batches(spark).filter(F.col("batch_id") < batch_id).drop("batch_id").join(ids, "delivery_id", "left_semi")
        chosen = lambda rows: detail.chosen_messages(detail.merge_candidates(rows, latest=self.latest)).select(*_READ)
        before, after = chosen(earlier), chosen(earlier.unionByName(new))
        kept = held.batches(spark).drop("batch_id").join(ids, "delivery_id", "left_semi")
        if self.latest:
            replaced = kept.join(before.select("delivery_id"), "delivery_id", "left_anti")
            lost = self._shares(before, -1).unionByName(self._shares(replaced, -1))
        else:
            before, after = [rows.join(kept.select("delivery_id"), "delivery_id", "left_anti") for rows in (before, after)]
            lost = self._shares(before, -1)
        changes.write_batch(self._summed(lost.unionByName(self._shares(after, 1))), batch_id)

    def read(self, orders: DataFrame, stored: DataFrame) -> DataFrame:
        """The current totals; keys without orders have no row."""
        changes = self._tables(orders, stored.select(*_READ))[1]
        return self._summed(changes.batches(orders.sparkSession).drop("batch_id")).filter(F.col(self.count) > 0)


def order_map(path: str) -> ChosenTotals:
    """Documents and amounts per day and map cell, over the first message of each order.
    Orders without a readable date or place are on no map."""
    keys = {"delivery_date": local_date("delivery_date"), "cell_lat": _cell("destination_lat"), "cell_lon": _cell("destination_lon")}
    return ChosenTotals(path, keys, "documents", latest=False, complete_keys=True)


def net_revenue(path: str) -> ChosenTotals:
    """Orders and revenue per date, district and category, over the latest message of each."""
    keys = {"delivery_date": local_date("delivery_date"), "delivery_destination": district("delivery_destination"), "food_category": F.col("food_category")}
    return ChosenTotals(path, keys, "orders", latest=True, complete_keys=False)


def document_orders(index: DataFrame) -> DataFrame:
    """Stored search documents as order rows."""
    rows = index.select("doc_id", documents.parsed_document(F.col("doc")).alias("d"))
    return rows.select(
        F.col("doc_id").alias("delivery_id"),
        local_text_time(F.col("d.deliveryDate")).alias("delivery_date"),
        F.col("d.foodCategory").alias("food_category"),
        F.col("d.foodPrice").alias("food_price"),
        F.col("d.deliveryDestination").alias("delivery_destination"),
        F.col("d.location.lat").alias("destination_lat"),
        F.col("d.location.lon").alias("destination_lon"),
        F.col("d.deliveryCharge").alias("delivery_charge"),
    )
