"""Feeds batches of rows to a streaming job to simulate incremental arrival."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.runtime import brief_scratch_folder
from eventlake.sources.warehouse import Warehouse
from tests.faults import reopen_warehouse, run_with_injected_failures

StreamJob = Callable[[DataFrame, Warehouse], StreamingQuery | None]


def run_job_per_batch(
    warehouse: Warehouse,
    job: StreamJob,
    batches: Sequence[DataFrame],
    stops: bool = False,
) -> None:
    """Run a job to completion after each batch. With ``stops``, also inject a failure after each table it changes."""
    with brief_scratch_folder(warehouse.spark, "inbox") as source_dir:
        stream = warehouse.spark.readStream.schema(batches[0].schema).parquet(
            source_dir.path
        )

        def run_to_completion(reopened: Warehouse) -> None:
            if query := job(stream, reopened):
                query.awaitTermination()

        for batch_df in batches:
            batch_df.write.parquet(source_dir.path, mode="append")
            assert not stops or run_with_injected_failures(warehouse, run_to_completion)
            run_to_completion(reopen_warehouse(warehouse))
