"""Storage of the running order totals, and the SQL views that read them.

A load writes only per-order deltas, so it never scans the existing totals, regardless of their size. The deltas
are merged on read with the latest base table, which is bucketed by order ID and therefore needs no shuffle.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from orderflow.schemas import BATCH_SCHEMA, ORDER_TOTALS_SCHEMA, TOTAL_AMOUNT
from orderflow.sources.bucketed import register_bucketed_table
from orderflow.sources.folder import Folder
from orderflow.sources.versioned import Snapshot, TableSpec
from orderflow.warehouse.merge import aggregate_batch_totals

TOTALS_VIEW = "order_summary"
LEDGER_VIEW = "order_summary_processed_batches"
_AMOUNT_SQL_TYPE = TOTAL_AMOUNT.simpleString()


@dataclass(frozen=True)
class RunningTotals(TableSpec):
    """Table spec for totals updated by additive deltas. The latest delta determines the customer ID.

    A null amount makes the total permanently null. With ``netting``, intended for sums of valid events and their
    corrections, nulls are ignored instead, a net amount of zero becomes null, and orders with no remaining items
    or amount are dropped.
    """

    netting: bool = False

    def increments(self, gold_df: DataFrame) -> DataFrame:
        """Compute per-order deltas from Gold rows, equivalent to merging their batches in order, oldest first."""
        return self.fold(
            aggregate_batch_totals(gold_df).withColumn(
                "_version", struct(*BATCH_SCHEMA.names)
            )
        )

    def fold(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.sparkSession.sql(
            self.fold_sql("{changes}"), changes=changes_df
        )

    def apply(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.sparkSession.sql(
            self.apply_sql("{rows}", "{changes}"), rows=base_df, changes=changes_df
        )

    def fold_sql(self, changes_relation: str) -> str:
        amount_condition = "true" if self.netting else "count(total_amount) = count(*)"
        return f"""
            SELECT
                order_id,
                max_by(customer_id, _version) AS customer_id,
                if(count(total_items) = count(*), sum(total_items), NULL) AS total_items,
                if({amount_condition}, try_cast(sum(total_amount) AS {_AMOUNT_SQL_TYPE}), NULL) AS total_amount
            FROM {changes_relation}
            GROUP BY order_id
        """

    def apply_sql(self, base_relation: str, changes_relation: str) -> str:
        def build_sum_sql(column: str) -> str:
            return f"if(old.order_id IS NULL, 0, old.{column}) + if(new.order_id IS NULL, 0, new.{column})"

        net_amount_sql = (
            "nullif(coalesce(old.total_amount, 0) + coalesce(new.total_amount, 0), 0)"
        )
        totals_sql = f"""
            SELECT
                coalesce(old.order_id, new.order_id) AS order_id,
                coalesce(new.customer_id, old.customer_id) AS customer_id,
                {build_sum_sql("total_items")} AS total_items,
                try_cast({net_amount_sql if self.netting else build_sum_sql("total_amount")} AS {_AMOUNT_SQL_TYPE}) AS total_amount
            FROM {base_relation} AS old FULL JOIN {changes_relation} AS new ON old.order_id = new.order_id
        """
        return (
            f"SELECT * FROM ({totals_sql}) WHERE total_items != 0 OR total_amount != 0"
            if self.netting
            else totals_sql
        )


TOTALS_SPEC = RunningTotals(ORDER_TOTALS_SCHEMA, key=["order_id"], bucketed=True)


def register_snapshot_views(snapshot: Snapshot, namespace: str) -> None:
    """Expose a snapshot as ``TOTALS_VIEW`` and ``LEDGER_VIEW`` in ``namespace`` without copying data.

    Both select from one shared view, so they switch to the next snapshot atomically.
    """
    spark = snapshot.store.folder.spark
    spec = snapshot.store.tables["totals"]
    ([base_uri], delta_uris), ([ledger_uri], _) = snapshot.parts(
        "totals"
    ), snapshot.parts("ledger")

    def build_scan_sql(uri: str) -> str:
        return (
            "SELECT * FROM parquet.`"
            + Folder(spark, uri).absolute().uri.replace("`", "``")
            + "`"
        )

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    base_table = f"{namespace}.{TOTALS_VIEW}_copy_{hashlib.sha256(base_uri.encode()).hexdigest()[:16]}"
    register_bucketed_table(base_table, Folder(spark, base_uri), spec.schema, spec.key)
    deltas_sql = spec.fold_sql(
        f"({' UNION ALL '.join(map(build_scan_sql, delta_uris))})"
    )
    totals_sql = (
        spec.apply_sql(base_table, f"({deltas_sql})")
        if delta_uris
        else f"SELECT * FROM {base_table}"
    )
    snapshot_view = f"{namespace}.{TOTALS_VIEW}_snapshot"
    spark.sql(f"""
        {"ALTER" if spark.catalog.tableExists(snapshot_view) else "CREATE"} VIEW {snapshot_view} AS
        SELECT 'totals' AS part, *, NULL AS run_id, NULL AS batch_id FROM ({totals_sql})
        UNION ALL
        SELECT 'ledger', NULL, NULL, NULL, NULL, run_id, batch_id FROM ({build_scan_sql(ledger_uri)})
    """)
    for view, table_name in ((TOTALS_VIEW, "totals"), (LEDGER_VIEW, "ledger")):
        columns = ", ".join(snapshot.store.tables[table_name].schema.names)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {namespace}.{view} AS SELECT {columns} FROM {snapshot_view} WHERE part = '{table_name}'"
        )
