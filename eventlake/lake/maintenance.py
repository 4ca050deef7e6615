"""Syncs a lake table with its source in a single run: backfills, reconciles and repairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.time import MINUTE, at, plus_seconds, within
from eventlake.lake.export import ExportedWindow, Exporter, ExportJob
from eventlake.lake.reconcile import Windows, repair
from eventlake.schema import TIME


def maintain(exporter: Exporter, job: ExportJob) -> DataFrame:
    """Sync every complete window of the job's length with the source and return one report row per window.

    Windows are aligned to the job's checkpoint, or to the source's earliest minute if there is none. They start at
    that anchor or the lake's earliest row, whichever is earlier, and end by the source's latest minute. Windows from
    the anchor onward are 'exported'; earlier ones are 'repaired' or 'kept'. Export and repair share one code path,
    since a pending window is just one with missing rows. The checkpoint advances only after the rows are committed,
    so an interrupted run is safe to retry.
    """
    lake = exporter.prepared_lake(job)
    source = exporter.sources[job.source_table]
    checkpoint, (earliest, latest) = exporter.checkpoints.get(job.key), source.extent()
    checkpoint_end = checkpoint and checkpoint.last_success_end
    windows = Windows(job.window, checkpoint_end or earliest or exporter.clock())
    start = windows.start_of(
        min(
            windows.anchor,
            lake.read().agg(F.min("ingested_at")).first()[0] or windows.anchor,
        )
    )
    end = max(start, windows.start_of(latest or start))
    in_range = within("ingested_at", start, end)
    reconciliation = repair(source.between(start, end), lake, windows, in_range)
    if end > windows.anchor:
        last_window = ExportedWindow(
            end - job.window, end, source.between(end - job.window, end).count()
        )
        exporter.checkpoints.save([exporter.checkpoint_for(job, last_window)])
        checkpoint_end = end
    counts_after = (
        lake.read()
        .filter(in_range)
        .groupBy(windows.start().alias("window_start"))
        .count()
    )
    window_start = plus_seconds(at(start), F.col("id") * job.window_minutes * MINUTE)
    all_windows = lake.spark.range((end - start) // job.window).select(
        window_start.alias("window_start")
    )
    action = F.when(F.col("window_start") >= at(windows.anchor), "exported").when(
        ~F.col("in_sync"), "repaired"
    )
    metrics = (
        all_windows.join(reconciliation, "window_start", "left")
        .join(counts_after, "window_start", "left")
        .fillna(0)
    )
    return metrics.select(
        "window_start",
        plus_seconds("window_start", job.window_minutes * MINUTE).alias("window_end"),
        action.otherwise("kept").alias("action"),
        F.col("lake_rows").alias("rows_before"),
        "missing_rows",
        "surplus_rows",
        F.col("count").alias("rows_after"),
        (at(checkpoint_end) if checkpoint_end else F.lit(None).cast(TIME)).alias(
            "checkpoint_end"
        ),
    )
