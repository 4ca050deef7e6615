"""Upsert rows into a stored table by key."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.prefilter import KeyFilter, split_candidates
from eventlake.sources.table import Marks, Table


def find_conflicting_keys(table: Table, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``digest`` of each batch key that is duplicated or already stored, with its ``_file`` if any.

    Only the key column is read. Hash collisions can add extra keys or files but never omit any.
    """
    digest = F.xxhash64(key).alias("digest")
    batch_digests = batch.select(digest)
    stored_candidates, _ = split_candidates(table.read_with_files(), key, batch_digests)
    digests_with_files = (
        batch_digests.groupBy("digest")
        .count()
        .join(stored_candidates.select(digest, "_file"), "digest", "left")
    )
    return digests_with_files.filter("count > 1 OR _file IS NOT NULL").drop("count")


class KeyedUpsert:
    """A copy-on-write upsert that finds and replaces the ``stored`` rows for a set of keys.

    Scans the key column in ``partitions``, or the whole table by default, to find files with matching keys.
    Only those files are rewritten, and their unmatched rows are copied rather than recomputed.
    """

    def __init__(
        self, table: Table, keys: KeyFilter, partitions: Collection[str] | None = None
    ):
        self._table = table
        self.files = table.files_of(keys.matching, partitions)
        affected_file_rows = table.read(self.files)
        self.stored = keys.matching(affected_file_rows)
        self.others = keys.others(affected_file_rows)

    def commit(self, updates: DataFrame, marks: Marks | None = None) -> None:
        """Replace the matched rows with ``updates``, unless a change with these marks was already committed."""
        self._table.exchange(
            self.files,
            self.others.unionByName(self._table.spec.regrouped(updates)),
            marks,
        )
