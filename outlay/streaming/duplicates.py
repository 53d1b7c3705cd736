"""Streaming alerts for duplicate payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from outlay.operators.audit import PAYMENT_KEY, filter_vouchered_charges
from outlay.schema import MONEY
from outlay.session import (
    SLICE_ROWS,
    session_settings,
    get_setting,
    get_shuffle_partitions,
)
from outlay.sources.files import Files
from outlay.streaming.running import start

_ALERT_SCHEMA = (
    "organization string, vendor_name string, document string, transaction_date string, "
    f"amount {MONEY}, copy_no bigint, batch bigint"
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def alert_on_duplicates(
    ledger: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append an alert to `<folder>/alerts` for each occurrence of a payment after the first.

    The query keeps a count for every payment key it has seen. This state grows without bound and
    can exceed memory, so it uses RocksDB unless the session configures another state store.
    """
    spark = ledger.sparkSession
    Files(spark).make_folder(f"{folder}/alerts")
    payments_df = filter_vouchered_charges(ledger).select(*PAYMENT_KEY)
    writer = (
        payments_df.groupBy(*PAYMENT_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .unionByName(payments_df, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: raise_alerts(batch, batch_id, folder))
    )
    with session_settings(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        },
    ):
        return start(writer, f"{folder}/checkpoint", every)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts, each with the id of the `batch` that raised it."""
    return spark.read.schema(_ALERT_SCHEMA).parquet(f"{folder}/alerts")


def raise_alerts(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write one alert for each new duplicate payment in a micro-batch.

    The batch has a row with null `copies` for each incoming payment, plus the updated running count
    for each duplicated key. Subtracting the incoming rows gives the count already handled, so
    earlier alerts need not be read. Each batch overwrites only its own partition, so replays are
    idempotent.
    """
    spark = batch.sparkSession
    previous_count = F.max("copies") - F.count_if(F.col("copies").isNull())
    duplicates_df = (
        batch.groupBy(*PAYMENT_KEY)
        .agg(
            F.greatest(previous_count, F.lit(1)).alias("raised"),
            F.max("copies").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    # A payment may have millions of duplicates, so slice its alerts across tasks to avoid skew.
    slice_rows = get_setting(spark, SLICE_ROWS)
    slice_start = F.col("first")
    alerts_df = (
        duplicates_df.withColumn(
            "first",
            F.explode(F.sequence(F.col("raised") + 1, "copies", F.lit(slice_rows))),
        )
        .repartition(get_shuffle_partitions(spark), *PAYMENT_KEY, slice_start)
        .withColumn(
            "copy_no",
            F.explode(
                F.sequence(slice_start, F.least(slice_start + slice_rows - 1, "copies"))
            ),
        )
        .select(*PAYMENT_KEY, "copy_no")
    )
    alerts_df.write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")
