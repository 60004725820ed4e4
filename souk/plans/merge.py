"""Merging newly arrived order rows into silver orders by order id.

Instead of rebuilding silver orders from every raw row, each arriving batch
is typed and repaired like the batch job, reduced to its last row per order
id, and merged: new ids are inserted and known ids replaced.  Only the months
that hold replaced orders are written again; the new version shares all others
with the one before.  It is published through the audit log, so a reader sees
either the table before or after a merge, never a partial one.

A row whose silver values equal the stored row (ignoring the load time) is
left as it is, so merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import silver
from souk.plans.loads import SILVER_LAYOUTS
from souk.plans.publish import LoadResult, Revision, TableMissing, Warehouse
from souk.session import configure, ensure_checkpoint_dir

PROCESS = "silver.merge_orders"
VALUE_COLUMNS = (
    "customer_id", "order_status", "purchase_ts", "delivered_carrier_ts", "logistics_quality_flag",
    "approval_ts", "delivered_customer_ts", "estimated_ts", "seller_to_carrier_lead_time", "delay_days",
    "lead_time_days", "is_late_int",
)


def last_row_per_order(batch: DataFrame, arrival: str | None) -> DataFrame:
    """Keep each order id's last arriving row of a batch.

    ``arrival`` names a column giving the rows' order within the batch.  A
    batch read straight from files may leave it out: rows then arrive in the
    order of file names and of rows within a file, however Spark schedules the
    files.  Any other frame without the column is refused by the analyser, as
    it has no file positions.
    """
    columns = batch.columns
    position = F.col(arrival) if arrival else F.struct("_metadata.file_path", "_metadata.row_index")
    placed = batch.select(F.struct(*columns).alias("_row"), position.alias("_arrival"))
    latest = placed.groupBy(F.col("_row.order_id").alias("_key")).agg(F.max_by("_row", "_arrival").alias("_row"))
    return latest.select("_row.*")


def merge_orders(
    spark: SparkSession, root: str, raw_batch: DataFrame, *, arrival: str | None = None
) -> LoadResult:
    """Upsert one batch of raw order rows into the published silver orders table."""
    configure(spark)
    wh = Warehouse(spark, root)
    merged_at = F.current_timestamp()

    def build() -> Revision:
        batch = silver.orders(last_row_per_order(raw_batch, arrival), merged_at)
        try:
            current = wh.read("silver", "orders")
        except TableMissing:
            return Revision(batch)
        old = current.select("order_id", *[F.col(c).alias(f"_old_{c}") for c in VALUE_COLUMNS])
        same = F.lit(True)
        for c in VALUE_COLUMNS:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        compared = batch.join(old, "order_id", "left")
        ensure_checkpoint_dir(spark)
        changed = compared.where(~same).select(*batch.columns).checkpoint()
        return Revision(changed, changed.select("order_id"))

    return wh.publish(PROCESS, "silver", "orders", build, layout=SILVER_LAYOUTS["orders"])


def merged_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).read("silver", "orders")


__all__ = ["merge_orders", "merged_orders", "last_row_per_order"]
