"""The staged batch job: raw extract -> typed lines -> clean -> segmented -> priced.

Each stage that later work reads more than once is written as a Parquet table
in the run's folder under the shared checkpoint location and read back, so the
statistics passes (exact medians and balance quantiles) scan a narrow columnar
table instead of re-running the plan, and a lost executor costs at most the
current stage.  The fill values and balance thresholds are small, so they are
brought to the driver and enter the next stage as literals.

:class:`CustomerStages` builds each stage on first use and keeps it for the
session: reports and questions over the same extract read the published
tables instead of recomputing them.
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.operators.cleaning import (
    FillValues,
    clip_outliers,
    deduplicated_filled,
    fill_values,
    outlier_flags,
    typed_lines,
)
from ledgerlight.operators.quality import outlier_counts, rejected_lines, validate_quality
from ledgerlight.operators.segments import (
    BalanceThresholds,
    add_revenue,
    add_segments,
    balance_thresholds,
)
from ledgerlight.plans.reports import cleaning_report
from ledgerlight.schema import (
    CLEAN_COLUMNS,
    ENRICHED_COLUMNS,
    ORDER_COLUMN,
    SEGMENTED_COLUMNS,
)
from ledgerlight.session import StageTables
from ledgerlight.sources.extract import RAW_TABLE, read_raw_extract, table_path
from ledgerlight.sources.outputs import Outputs


def fan_out(df: DataFrame) -> DataFrame:
    """Spread an extract whose rows arrive in few splits, compared with the cluster's cores.

    Parsing the extract is CPU-bound, and a row group is read by one task however many
    splits its file has, so the splits that hold rows are counted.  The count
    reads the files' footers only.  Lines are dealt out by their number: dealing them in turn
    would sort them first.  If at least half of the cores have a split, moving all lines
    costs more than it gains.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    filled = df.select(F.spark_partition_id().alias("split")).distinct().count()
    return df.repartition(cores, ORDER_COLUMN) if 2 * filled <= cores else df


class CustomerStages:
    """Lazily built, written and reloaded stage tables of one extract.

    With ``outputs`` the tables that last beyond the session are published there.
    """

    def __init__(self, spark: SparkSession, raw_path: str, fmt: str = "parquet", outputs: Outputs | None = None):
        self.raw_path = raw_path
        self.fmt = fmt
        self.spark = spark
        self.outputs = outputs
        self._tables: StageTables | None = None

    def _keep(self, df: DataFrame, name: str, lasting: bool = True) -> DataFrame:
        if self.outputs is not None and lasting:
            return self.outputs.publish(df, name)
        self._tables = self._tables or StageTables(self.spark, "stages")
        return self._tables.keep(df, name)

    def _published(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as a lasting output, if there are any; it is cheap to compute from the table before it."""
        return df if self.outputs is None else self.outputs.publish(df, name)

    @property
    def raw(self) -> DataFrame:
        return fan_out(read_raw_extract(self.spark, self.raw_path, self.fmt))

    @cached_property
    def typed(self) -> DataFrame:
        """Every delivered line after the text and type stages (written once)."""
        return self._keep(typed_lines(self.raw), "typed", lasting=False)

    @cached_property
    def fills(self) -> FillValues:
        return fill_values(self.typed)

    @cached_property
    def clean_with_order(self) -> DataFrame:
        """Clean customers plus the SourceLine of the kept line and what was clipped in it."""
        kept = deduplicated_filled(self.typed, self.fills).withColumns(outlier_flags())
        return self._keep(clip_outliers(kept).select(ORDER_COLUMN, *CLEAN_COLUMNS, *outlier_flags()), "clean_lines", lasting=False)

    @cached_property
    def clean(self) -> DataFrame:
        """The 13-column clean customers."""
        return self._published(self.clean_with_order.select(*CLEAN_COLUMNS), "bank_customers_clean")

    @property
    def outliers(self) -> DataFrame:
        return outlier_counts(self.clean_with_order)

    @cached_property
    def validation(self) -> DataFrame:
        return self._keep(validate_quality(self.clean), "quality_rules")

    @cached_property
    def report(self) -> DataFrame:
        return self._keep(cleaning_report(self), "cleaning_report")

    @cached_property
    def thresholds(self) -> BalanceThresholds:
        return balance_thresholds(self.clean)

    @cached_property
    def segmented(self) -> DataFrame:
        """Clean customers with their segments (17 columns)."""
        return self._published(add_segments(self.clean, self.thresholds).select(*SEGMENTED_COLUMNS), "bank_customers_segmented")

    @cached_property
    def enriched(self) -> DataFrame:
        """The 18-column customer table (segments and revenue), written once."""
        return self._keep(add_revenue(self.segmented).select(*ENRICHED_COLUMNS), "bank_customers_revenue")


_REGISTRY: dict[tuple, CustomerStages] = {}
_LOCK = threading.Lock()


def _signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the input's files, so a changed extract is never served stale.

    The file system that Spark reads from is asked; if it cannot tell, the
    signature is a new one, and nothing is reused.
    """
    try:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        found = target.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(target, True)
        files = []
        while found.hasNext():
            file = found.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        return tuple(sorted(files))
    except Py4JJavaError:
        return (uuid.uuid4().hex,)


def stages_for(spark: SparkSession, raw_path: str, fmt: str = "parquet") -> CustomerStages:
    """The session's stage tables for one extract, built on first use."""
    key = (
        spark.sparkContext.applicationId,
        spark.sparkContext.getCheckpointDir(),
        raw_path,
        fmt,
        _signature(spark, raw_path),
    )
    with _LOCK:
        stages = _REGISTRY.get(key)
        if stages is None:
            stages = CustomerStages(spark, raw_path, fmt)
            _REGISTRY[key] = stages
        return stages


def stages_in(spark: SparkSession, data_dir: str) -> CustomerStages:
    """Stage tables of the extract kept in a data folder."""
    return stages_for(spark, table_path(data_dir, RAW_TABLE))


def audited_stages(spark: SparkSession, raw_path: str, outputs: Outputs) -> CustomerStages:
    """Rebuild and publish the clean table, its quality rules and the cleaning report."""
    stages = CustomerStages(spark, raw_path, outputs=outputs)
    _ = stages.clean, stages.validation, stages.report  # each is written on first use
    return stages


def load_customers(customers: DataFrame, outputs: Outputs) -> DataFrame:
    """Replace the table ``customers`` that reports, views and ad-hoc queries read."""
    outputs.publish(customers, "customers").createOrReplaceTempView("customers")
    return customers.sparkSession.table("customers")


def refresh_customers(spark: SparkSession, raw_path: str, outputs: Outputs) -> DataFrame:
    """Run the whole batch job: every output is rebuilt from the extract and published.

    Returns the 18-column customer table, which is also registered as ``customers``.
    """
    return load_customers(audited_stages(spark, raw_path, outputs).enriched, outputs)


#: The outputs of the batch job that other systems read, by their lasting names.
BATCH_OUTPUTS = (
    "bank_customers_clean",
    "bank_customers_segmented",
    "bank_customers_revenue",
    "customers",
    "rejected_rows",
    "cleaning_report",
)


def run_batch(spark: SparkSession, raw_path: str, outputs: Outputs) -> DataFrame:
    """Publish every output of the batch job, read each back and count its rows: output, row_count."""
    refresh_customers(spark, raw_path, outputs)
    outputs.publish(rejected_lines(read_raw_extract(spark, raw_path)), "rejected_rows")
    counts = [outputs.read(name).agg(F.lit(name).alias("output"), F.count("*").alias("row_count")) for name in BATCH_OUTPUTS]
    return reduce(DataFrame.unionByName, counts)
