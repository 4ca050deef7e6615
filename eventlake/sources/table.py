"""Plain Parquet tables with optional daily partitioning and crash-safe commits.

Any Parquet reader can read a table by its path. Overwriting in place would lose rows if a job failed midway, so
rows are staged first. A commit log entry then records the files to add and remove, along with the job's progress.
An interrupted commit is completed the next time the table is opened. A table supports one writer at a time.
"""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.runtime import create_small_df
from eventlake.schema import schemas_match
from eventlake.sources.folder import Folder
from eventlake.sources.spec import SchemaMismatch, TableSpec, parse_partition_date

Marks = Mapping[str, Any]

_NOTES = "_notes"
_STAGED = "_staged"
_APPENDED = "append-"


class State(NamedTuple):
    """Table state from the commit log. Appends are numbered; those up to ``mixed`` may have been rewritten."""

    version: int = 0
    declaration: dict | None = None
    marks: Marks = {}
    appends: int = 0
    mixed: int = 0
    change: str = "none"


def read_table_spec(name: str, home: Folder) -> TableSpec | None:
    """Return the spec of the table stored in ``home``, or None if there is no table."""
    commit_file = (home / _NOTES).last_name("0*")
    return commit_file and TableSpec.declared_as(
        name, json.loads((home / _NOTES).read_text(commit_file))["state"]["declaration"]
    )


def collect_file_names(rows: DataFrame) -> list[str]:
    """Collect the distinct non-null values of the ``_file`` column."""
    return [row[0] for row in rows.select("_file").dropna().distinct().collect()]


class Table:
    """A stored table. Superseded files move to ``archive_dir``, so re-read the table after each commit."""

    def __init__(
        self,
        spec: TableSpec,
        home: Folder,
        archive_dir: Folder,
        on_publish: Callable[["Table"], None],
    ):
        self.spec = spec
        self.home = home
        self.spark = home.spark
        self._attic = archive_dir
        self._notes = home / _NOTES
        self._on_publish = on_publish
        self._own = set()
        self._own_superseded = []
        self._lock = threading.RLock()

    def state(self) -> State:
        """Return the latest table state, completing any pending commit first."""
        with self._lock:
            commit_file = self._notes.last_name("0*")
            commit = (
                json.loads(self._notes.read_text(commit_file))
                if commit_file
                else {"state": {}}
            )
            if commit_file and commit_file.endswith(".pending"):
                self._swap(**commit)
            return State(**commit["state"])

    def exists(self) -> bool:
        return self.state().version > 0

    def stored_schema(self) -> StructType:
        metadata = self.state().declaration
        return StructType.fromJson(metadata["schema"]) if metadata else self.spec.schema

    def mark(self, name: str) -> Any:
        """Return the latest value of a commit marker, or None if it is not set."""
        return self.state().marks.get(name)

    def has(self, marks: Marks | None) -> bool:
        """Return whether the commit with these markers has already been applied."""
        return bool(marks) and marks.items() <= self.state().marks.items()

    def parts(self, on_days: Callable[[date], bool] | None = None) -> list[str]:
        """List the date partitions, optionally filtered by ``on_days``, or the files of an unpartitioned table."""
        names = self.home.visible_names() if self.exists() else []
        return [
            name
            for name in names
            if on_days is None or on_days(parse_partition_date(name))
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions, files or staging directories from ``write``."""
        schema = self.stored_schema()
        if not (self.home.has(_NOTES) if parts is None else parts):
            return create_small_df(self.spark, [], schema)
        paths = (
            [self.home.path]
            if parts is None
            else [f"{self.home.path}/{name}" for name in parts]
        )
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_appends(self, after: int | None, through: int) -> DataFrame:
        """Read the appends in ``(after, through]``, where None means no lower bound. Other files are not opened."""
        append_id = F.regexp_extract("_metadata.file_name", rf"^{_APPENDED}(\d+)", 1)
        return self.read().filter(
            append_id.between(
                "" if after is None else f"{after + 1:012d}", f"{through:012d}"
            )
        )

    def last_replaced(self) -> DataFrame:
        """Read the files superseded by the latest commit."""
        archive_dir = (self._attic / self.state().change).make()
        return self.spark.read.schema(self.stored_schema()).parquet(
            archive_dir.path, recursiveFileLookup=True
        )

    def read_with_files(self, parts: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but add a ``_file`` column with each row's source file."""
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -2 if self.spec.dated_by else -1
        )
        selected_parts = self.parts() if parts is None else parts
        return self.read(parts).withColumn(
            "_file", relative_path if selected_parts else F.lit(None).cast("string")
        )

    def files_of(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        parts: Collection[str] | None = None,
    ) -> list[str]:
        """List the files with a row that passes ``filter_rows``. Only the columns it references are scanned."""
        if not (self.parts() if parts is None else parts):
            return []
        return collect_file_names(filter_rows(self.read_with_files(parts)))

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        if self.exists():
            self._on_publish(self)
        else:
            self.publish()
        return self

    def append(self, rows: DataFrame, marks: Marks | None = None) -> None:
        """Append rows, unless the commit with these markers has already been applied."""
        self.exchange([], rows, marks)

    def exchange(
        self, parts: Collection[str], rows: DataFrame, marks: Marks | None = None
    ) -> None:
        """Overwrite the given partitions or files, unless the commit with these markers has already been applied."""
        if not self.has(marks):
            self.publish(self.write(rows), parts, marks)

    def replace(self, rows: DataFrame | None, marks: Marks | None = None) -> "Table":
        """Overwrite the table using the declared schema, keeping only the given rows and markers, if any."""
        written = [] if rows is None else self.write(rows)
        previous_state = self.state()
        new_state = State(
            previous_state.version + 1,
            self.spec.declaration(),
            marks or {},
            previous_state.appends + 1,
            previous_state.appends + 1,
        )
        self._commit(new_state, written, self.parts(), "")
        return self

    def write(self, rows: DataFrame, distributed: bool = False) -> list[str]:
        """Stage rows for ``publish``. Set ``distributed`` to keep their existing partitioning."""
        staging_dir = f"{_STAGED}/{uuid.uuid4().hex}"
        self.spec.write(rows, f"{self.home.path}/{staging_dir}", distributed)
        self._own.add(staging_dir)
        return [staging_dir]

    def publish(
        self,
        written: Collection[str] = (),
        dropped: Collection[str] = (),
        marks: Marks | None = None,
    ) -> None:
        """Add staged files, drop the given partitions or files, and record the markers in one crash-safe commit."""
        if not schemas_match(self.stored_schema(), self.spec.schema):
            raise SchemaMismatch(
                f"{self.spec.name} is stored as {self.stored_schema().simpleString()}"
            )
        if not all(map(self.home.has, dropped)):
            raise RuntimeError(f"{self.spec.name} was changed by another writer")
        version, _, stored_marks, appends, rewritten_through, _ = self.state()
        append_counters = (
            (appends, appends)
            if dropped
            else (appends + bool(written), rewritten_through)
        )
        state = State(
            version + 1,
            self.spec.declaration(),
            {**stored_marks, **(marks or {})},
            *append_counters,
        )
        self._commit(
            state,
            list(written),
            list(dropped),
            "" if dropped else f"{_APPENDED}{state.appends:012d}-",
        )

    def _commit(
        self, state: State, written: list[str], dropped: list[str], prefix: str
    ) -> None:
        state = state._replace(change=f"{state.version:012d}-{uuid.uuid4().hex[:8]}")
        commit = {
            "state": state._asdict(),
            "written": written,
            "dropped": dropped,
            "prefix": prefix,
        }
        with self._lock:
            self._notes.write_new_text(
                f"{state.version:012d}.pending", json.dumps(commit)
            )
            self._own_superseded += [
                f"{state.change}/{name}" for name in self._own.intersection(dropped)
            ]
            self._own.update(self._swap(**commit))
            for staging_dir in self._own.intersection(written):
                self.home.remove(staging_dir)
            self._own.difference_update(written, dropped)
        self._on_publish(self)

    def _swap(
        self, state: dict, written: list[str], dropped: list[str], prefix: str
    ) -> list[str]:
        """Apply a commit's outstanding file moves and return the files that were moved in individually."""
        version = state["version"]
        archive_dir = self._attic / state["change"]
        for name in dropped:
            self.home.move_once(name, archive_dir, name)
        added_files = [
            name
            for staging_dir in written
            for name in (self.home / staging_dir).merge_into(self.home, prefix)
        ]
        for partition in {name.rpartition("/")[0] for name in dropped} - {""}:
            if not (self.home / partition).names():
                self.home.move_once(partition, archive_dir, f"_emptied/{partition}")
        self._notes.move_once(f"{version - 1:012d}.json", archive_dir, "_note.json")
        self._notes.move_once(
            f"{version:012d}.pending", self._notes, f"{version:012d}.json"
        )
        return added_files

    def discard_superseded(self) -> None:
        """Delete the files that this instance both added and superseded. Others are left for a retention job."""
        while self._own_superseded:
            self._attic.remove(self._own_superseded.pop())

    def superseded(self) -> list[str]:
        """List the directories that hold superseded files or uncommitted staged files."""
        self.state()
        return [
            f"{folder.path}/{name}"
            for folder in (self._attic, self.home / _STAGED)
            for name in folder.names()
        ]
