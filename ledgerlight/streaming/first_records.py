"""Keep the first delivered line per customer while extract lines keep arriving.

Lines land as files in a folder and are read as a stream with the extract's declared
schema.  Spark records progress in the checkpoint folder, so a restart resumes exactly
where the last committed batch ended.  The output table is the state: it holds the kept
line of every customer seen so far.  Each batch is reduced to its first line per customer,
and of those ``foreachBatch`` appends the ones that come before the customer's kept line
(a later arrival may carry a smaller SourceLine).  So the state grows on disk, not in
memory.  The table is merge-on-read: its current row per customer is the smallest
SourceLine.  Replaying a batch after a crash finds its lines kept already, and no file is
ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.cleaning import keep_first_per_key
from ledgerlight.schema import KEY_COLUMN, ORDER_COLUMN, RAW_COLUMNS, RAW_SCHEMA
from ledgerlight.session import new_run_folder, write_and_reload


def earlier_than_kept(arrived: DataFrame, table: DataFrame) -> DataFrame:
    """Arrived lines, one per customer, that come before every line of that customer in the table.

    The table is narrowed to the arrived customers first, so a small batch moves few rows.
    """
    kept = table.select(KEY_COLUMN, F.col(ORDER_COLUMN).alias("_kept")).join(arrived.select(KEY_COLUMN), KEY_COLUMN, "left_semi")
    kept = kept.withColumnRenamed(KEY_COLUMN, "_customer")
    known = (F.col(KEY_COLUMN) == F.col("_customer")) & (F.col("_kept") <= F.col(ORDER_COLUMN))
    return arrived.join(kept, known, "left_anti")


def add_first_lines(batch: DataFrame, table: str, batch_id: int) -> None:
    """Put the batch's lines that are the first of their customer so far into the table."""
    spark = batch.sparkSession
    firsts = keep_first_per_key(batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        arrived = write_and_reload(firsts, f"{new_run_folder(spark, 'arrived')}/lines")
        firsts = earlier_than_kept(arrived, spark.read.schema(RAW_SCHEMA).parquet(table))
    firsts.withColumn("_batch", F.lit(batch_id)).write.mode("append").parquet(table)


def start_first_records(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
):
    """Start the continuous job; returns the ``StreamingQuery``.

    ``source`` is the landing folder; ``file_glob`` narrows it to the extract's
    files when other tables share the folder.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query keeps running.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    lines = reader.format(fmt).load(source)

    writer = (
        lines.where(F.col(KEY_COLUMN).isNotNull())
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: add_first_lines(batch, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_first_records(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of the output table: the kept line per customer number."""
    updates = spark.read.parquet(table).select(*RAW_COLUMNS)
    return keep_first_per_key(updates, KEY_COLUMN, ORDER_COLUMN)


def run_first_records(spark: SparkSession, source: str, table: str, checkpoint: str, **kwargs) -> DataFrame:
    """Process every available line, wait for the run to finish, return the table."""
    query = start_first_records(spark, source, table, checkpoint, available_now=True, **kwargs)
    query.awaitTermination()
    return read_first_records(spark, table)
