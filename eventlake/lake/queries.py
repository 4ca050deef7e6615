"""Lake jobs that run against a dataset. Jobs that write operate on copies in a scratch warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.lake import compaction, maintenance, reconcile
from eventlake.lake.checkpoints import backlog
from eventlake.lake.export import Exporter, ExportJob
from eventlake.lake.origins import DeduplicatedSource, ExportSource
from eventlake.lake.tables import import_lake_table
from eventlake.plans.layers import derive_bronze, silver_ingestion_times
from eventlake.runtime import create_small_df
from eventlake.sources import dataset
from eventlake.sources.warehouse import BRONZE, CHECKPOINTS, SILVER, Warehouse

MAIN_JOB = ExportJob()
BACKUP_JOB = ExportJob("backup_export", BRONZE.name, "lakehouse.backup_events")
# Default timestamp recorded in checkpoints. Fixed so that results are reproducible.
RUN_TIME = datetime(2025, 3, 10, 0, 15)


def _bronze_exporter(spark: SparkSession, data_dir: str) -> Exporter:
    return Exporter(
        Warehouse.scratch(spark),
        {BRONZE.name: ExportSource(derive_bronze(spark, data_dir))},
    )


def resumed_exporter(spark: SparkSession, data_dir: str) -> Exporter:
    """Create an exporter whose warehouse is seeded with the dataset's lake table and checkpoints."""
    exporter = _bronze_exporter(spark, data_dir)
    import_lake_table(exporter.warehouse, dataset.lake_events(spark, data_dir))
    exporter.checkpoints.table.replace(dataset.job_checkpoints(spark, data_dir))
    return exporter


def lake_export_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest five minutes of bronze into a new lake table, and return that table."""
    exporter = _bronze_exporter(spark, data_dir)
    exporter.run(MAIN_JOB)
    return exporter.lake(MAIN_JOB).read()


def lake_export_next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the five minutes after the checkpoint to the lake table, and return that table."""
    exporter = resumed_exporter(spark, data_dir)
    exporter.run(MAIN_JOB)
    return exporter.lake(MAIN_JOB).read()


def lake_export_all_jobs(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export one window for every registered job and for the backup job; return the checkpoints."""
    bronze = derive_bronze(spark, data_dir)
    sources = {
        BRONZE.name: ExportSource(bronze),
        SILVER.name: DeduplicatedSource(bronze),
    }
    warehouse = Warehouse.scratch(spark)
    warehouse.table(CHECKPOINTS).replace(dataset.job_checkpoints(spark, data_dir))
    Exporter(warehouse, sources, clock=lambda: run_time).run_all([BACKUP_JOB])
    return warehouse.read(CHECKPOINTS)


def lake_export_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entire backlog in one run, and return the exported windows."""
    return resumed_exporter(spark, data_dir).catch_up(MAIN_JOB)


def checkpoint_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each export checkpoint lags behind its source, or whether it is ahead."""
    bronze = derive_bronze(spark, data_dir)
    sources = {BRONZE.name: bronze, SILVER.name: silver_ingestion_times(bronze)}
    return backlog(dataset.job_checkpoints(spark, data_dir), sources, MAIN_JOB.window)


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lake with bronze per window to find missing and duplicate exports."""
    return reconcile.reconcile(
        derive_bronze(spark, data_dir), dataset.lake_events(spark, data_dir)
    )


def lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export out-of-sync windows, and return the lake table with repaired rows flagged."""
    lake = import_lake_table(
        Warehouse.scratch(spark), dataset.lake_events(spark, data_dir)
    )
    comparison = reconcile.repair(derive_bronze(spark, data_dir), lake)
    return reconcile.flag_faulty(lake.read(), comparison, "repaired")


def lake_maintenance_run(
    spark: SparkSession, data_dir: str, window_minutes: int = 15
) -> DataFrame:
    """Export the bronze backlog, repair the lake, and report the action taken for each window."""
    return maintenance.maintain(
        resumed_exporter(spark, data_dir), ExportJob(window_minutes=window_minutes)
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake as many small files, compact it, and summarise each daily partition."""
    events = dataset.lake_events(spark, data_dir).repartition(
        2 * spark.sparkContext.defaultParallelism
    )
    lake = import_lake_table(Warehouse.scratch(spark), events)
    before = compaction.files_by_day(lake)
    compaction.compact(lake)
    after = compaction.files_by_day(lake)
    file_counts = create_small_df(
        spark,
        [(day, len(before[day].files), len(after[day].files)) for day in after],
        "ingest_date date, files_before bigint, files_after bigint",
    )
    return compaction.daily_summary(lake.read()).join(file_counts, "ingest_date")
