"""Parquet output tables with atomic, idempotent writes per load or micro-batch.

Each load is written to a hidden staging directory and then renamed, so readers never see a partial write and a retried
load is detected by its ID. Like Spark's own checkpoints, this requires storage with atomic renames and a single writer.
"""

import uuid
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargotide.sources.folders import Folder
from cargotide.sources.tables import empty_table, file_stream

# Number of its own versions that a stream retains, since readers may still be using an older one.
KEPT_VERSIONS = 10
MAX_SEGMENTS = 16


class _OutputTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folder = Folder(spark, path)
        self._folder.create()

    def _publish(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> None:
        staging_name = f"_draft-{uuid.uuid4().hex}"
        rows.to(self._schema.toNullable()).write.parquet(
            f"{self._folder.path}/{staging_name}", partitionBy=partition_by
        )
        self._folder.rename(staging_name, name)

    def _read(self, names: Iterable[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in names]
        if not paths:
            return empty_table(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )


class AppendOnlyTable(_OutputTable):
    """An append-only table with one ``load=<load_id>`` directory per load. Other jobs can read it as a stream."""

    @property
    def loads(self) -> list[str]:
        return [unquote(name.removeprefix("load=")) for name in self._folder.names()]

    def add(self, rows: DataFrame, load_id: int | str) -> None:
        """Append ``rows``, unless a load with this ID already exists."""
        if not self._folder.exists(self._name(load_id)):
            self._publish(rows, self._name(load_id))

    def read(self, loads: Iterable[int | str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        return self._read([""] if loads is None else map(self._name, loads))

    def stream(self) -> DataFrame:
        return (
            file_stream(self._spark, self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.path)
        )

    @staticmethod
    def _name(load_id: int | str) -> str:
        return f"load={quote(str(load_id), safe='')}"


class DatePartitionedTable(_OutputTable):
    """A table with one directory per micro-batch, each partitioned by ``date`` so that lookups scan few files."""

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows``, unless this micro-batch has already been written."""
        if not self._folder.exists(f"load={batch_id}"):
            self._publish(rows, f"load={batch_id}", ["date"])

    def read(self) -> DataFrame:
        """Read all rows, with their micro-batch ID in the ``load`` column."""
        return self._spark.read.schema(
            StructType([*self._schema]).add("load", "long")
        ).parquet(self._folder.path)

    def on_dates_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose ``date`` occurs in ``rows``."""
        dates = [date for (date,) in rows.select("date").distinct().collect()]
        return self.read().where(F.col("date").isin(dates))


class VersionedTable(_OutputTable):
    """A small table that each load rewrites as a snapshot ``<version>-<load_id>``. The highest version is current."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path, schema)
        self._versions = {
            unquote(name.partition("-")[2]): name
            for name in sorted(self._folder.names())
        }
        self._own_batches: deque[str] = deque()

    @property
    def loads(self) -> list[str]:
        """The IDs of the applied loads, oldest first."""
        return list(self._versions)

    def read(self, back: int = 0) -> DataFrame:
        """Read the latest committed snapshot, or the one ``back`` loads earlier. The result is empty if none exists."""
        return self._read(islice(reversed(self._versions.values()), back, back + 1))

    def apply(
        self, load_id: int | str, transform: Callable[[DataFrame], DataFrame]
    ) -> bool:
        """Commit ``transform(current table)`` as the next version. Return False if ``load_id`` was already applied.

        A load ID is either a name, which is retained indefinitely, or a micro-batch ID. Spark replays only its last
        micro-batch, so older micro-batch versions are deleted by the run that wrote them.
        """
        if str(load_id) in self._versions:
            return False
        latest_name = next(reversed(self._versions.values()), None)
        version = int(latest_name.partition("-")[0]) + 1 if latest_name else 0
        name = f"{version:010d}-{quote(str(load_id), safe='')}"
        self._publish(transform(self.read()), name)
        self._versions[str(load_id)] = name
        if isinstance(load_id, int):
            self._own_batches.append(str(load_id))
            if len(self._own_batches) > KEPT_VERSIONS:
                self._folder.remove(self._versions.pop(self._own_batches.popleft()))
        return True


class DeltaTable(_OutputTable):
    """A large table to which each load appends only its changes, as a segment ``<version>-<version>-<load_id>``.

    ``merge`` reduces the rows of any consecutive loads to one row per key, and its result can be merged again. Once
    there are many segments, the newest are compacted into one named ``<first>-<last>-``, together with older segments
    that are no larger. Each row is therefore rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge
        self._loads: dict[str, str] = {}
        self._segments: list[str] = []
        self._own: set[str] = set()
        self._superseded: list[str] = []
        for name in sorted(
            self._folder.names(),
            key=lambda name: (
                _parse_version_range(name)[0],
                -_parse_version_range(name)[1],
            ),
        ):
            if load_id := name.split("-", 2)[2]:
                self._loads[unquote(load_id)] = name
            if _parse_version_range(name)[0] >= self._next_number:
                self._segments.append(name)

    @property
    def loads(self) -> list[str]:
        return list(self._loads)

    def read(self) -> DataFrame:
        """Read the merged table as of the last committed load."""
        return self._merge(self.unmerged())

    def unmerged(self, without: int | None = None) -> DataFrame:
        """Read all stored changes. A micro-batch excludes its own ID via ``without``, in case it is being replayed."""
        return self._read(
            name for name in self._segments if name != self._loads.get(str(without))
        )

    def changes(self, load_id: int | str) -> DataFrame:
        return self._read([self._loads[str(load_id)]])

    def add(self, load_id: int | str, changes: Callable[[], DataFrame]) -> bool:
        """Append ``changes()``. Return False if ``load_id``, a name or a micro-batch ID, was already added."""
        if load_id == "":
            raise ValueError("a load needs a name")
        if str(load_id) in self._loads:
            return False
        if len(self._segments) >= MAX_SEGMENTS:
            self._compact()
        name = f"{self._next_number:010d}-{self._next_number:010d}-{quote(str(load_id), safe='')}"
        self._publish(changes(), name)
        self._loads[str(load_id)] = name
        self._segments.append(name)
        if isinstance(load_id, int):
            self._own.add(name)
        return True

    @property
    def _next_number(self) -> int:
        return _parse_version_range(self._segments[-1])[1] + 1 if self._segments else 0

    def _compact(self) -> None:
        """Merge the newest segments. Those this run wrote are deleted one compaction later, once readers are done."""
        sizes = [self._folder.size(name) for name in self._segments]
        start = min(len(sizes) - 2, len(sizes) * 3 // 4)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        to_compact = self._segments[start:]
        name = f"{_parse_version_range(to_compact[0])[0]:010d}-{_parse_version_range(to_compact[-1])[1]:010d}-"
        self._publish(self._merge(self._read(to_compact)), name)
        self._segments[start:] = [name]
        self._own.add(name)
        for stale_segment in self._own.intersection(self._superseded):
            self._folder.remove(stale_segment)
            self._own.remove(stale_segment)
            self._loads.pop(stale_segment.split("-", 2)[2], None)
        self._superseded = to_compact


def _parse_version_range(name: str) -> tuple[int, int]:
    first, last, _ = name.split("-", 2)
    return int(first), int(last)
