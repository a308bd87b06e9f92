"""The payment fact while payments and orders both keep arriving.

Both are streams. Either side waits in the stream's state for the other, for
any length of time, because a late order, or a second row of an order, still
has to meet every payment of it. The state is kept on the executors' disks and
in the checkpoint, and grows with both tables.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.validity import is_valid_payment
from paylens.operators.facts import FACT_COLUMNS, PAYMENT_FACT_COLUMNS, join_customers
from paylens.operators.quality import active_orders
from paylens.operators.skew import HEAVY_SHARE
from paylens.plans.publish import path_exists
from paylens.streaming.jobs import start_query

# Parts that the payments of one bulk order are dealt to. Its order row waits in all of them.
PARTS = 8
# State lies on disk, in one store per task instead of four.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on disk instead of in memory."""
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _bulk_orders(spark: SparkSession, landed: DataFrame | None, checkpoint: str) -> list[str] | None:
    """The orders with very many payments in ``landed`` when the checkpoint was begun; None if that was not looked up.

    What waits in the state was dealt by them, so they are kept in the checkpoint.
    """
    path = f"{checkpoint}/bulk_orders"
    if path_exists(spark, f"{checkpoint}/offsets"):
        return spark.read.parquet(path).first()["ids"] if path_exists(spark, path) else None
    if landed is None:
        return None
    # Finds every order above the share in one pass, and perhaps some others, which does no harm.
    found = landed.filter("order_id is not null").stat.freqItems(["order_id"], HEAVY_SHARE).toDF("ids")
    found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["ids"]


def join_streams(payments: DataFrame, orders: DataFrame, parts: int = PARTS, bulk: list[str] | None = None) -> DataFrame:
    """Valid payments joined to active orders of exactly the same id, whichever arrives first.

    The payments of a ``bulk`` order (None: of any order) are dealt to ``parts``
    parts, so that no task holds them all. Keep both the same for the life of a
    checkpoint.
    """
    is_bulk = F.lit(True) if bulk is None else F.col("order_id").isin(bulk)
    first, last = F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint")
    valid = payments.filter(is_valid_payment(F.col("payment_value"), F.col("payment_installments")) &
                            F.col("order_id").isNotNull())
    dealt = valid.select(*PAYMENT_FACT_COLUMNS, F.when(
        is_bulk, F.pmod(F.xxhash64(*PAYMENT_FACT_COLUMNS), F.lit(parts))).otherwise(first).alias("part"))
    waiting = active_orders(orders).filter(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "order_status",
        F.explode(F.sequence(first, F.when(is_bulk, last).otherwise(first))).alias("part"))
    return dealt.join(waiting, ["order_id", "part"]).drop("part")


def fact_of_two_streams(payments: DataFrame, orders: DataFrame, customers: DataFrame, rate: float, path: str,
                        checkpoint: str, parts: int = PARTS, available_now: bool = True,
                        landed: DataFrame | None = None) -> StreamingQuery:
    """Keep the payment fact at ``path`` up to date with two streams; ``customers`` and ``rate`` are fixed.

    With ``landed``, the payments there are at the first start, only their bulk
    orders are dealt to several tasks, which saves most of the state. Without,
    all orders are: choose that if bulk orders are still to come.

    Every micro-batch writes a folder named by its id. A batch that is run again
    after a stop replaces that folder, so no row is lost or repeated.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fact = join_customers(batch, customers) \
            .withColumn("payment_value_clp", F.col("payment_value") * F.lit(float(rate)))
        fact.select(*FACT_COLUMNS).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    spark = payments.sparkSession
    joined = join_streams(payments, orders, parts, _bulk_orders(spark, landed, checkpoint))
    with _state_on_disk(spark):
        return start_query(joined.writeStream.foreachBatch(write_batch), checkpoint,
                           available_now)
