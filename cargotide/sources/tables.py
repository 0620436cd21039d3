"""Input tables with their declared schemas, and helpers for plain Parquet output."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cargotide.sources.folders import Folder

# (stored, declared) type pairs that convert losslessly. Timestamps without a time zone are interpreted as UTC.
_COMPATIBLE_TYPES = [(IntegerType(), LongType()), (TimestampNTZType(), TimestampType())]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """The definition of a Parquet table, stored as a single file or as a directory of files."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the declared columns. The schema is validated first, as Spark would fill a missing column with nulls."""
        declared_schema = self._checked_schema(spark, path)
        return (
            spark.read.schema(declared_schema)
            .parquet(path)
            .select(*declared_schema.names)
        )

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they are added.

        Each micro-batch reads all pending files, because the files of a stored table overlap in arrival order.
        """
        source = Folder(spark, path)
        if not any(source.names()):
            # Partition directories created after the stream starts must not add columns to it.
            return (
                file_stream(spark, self.schema)
                .option("recursiveFileLookup", True)
                .parquet(path)
            )
        declared_schema = self._checked_schema(spark, path)
        if source.is_file():
            # The file source accepts a directory or a glob pattern, but not the path of a single file.
            path = f"{path[:-1]}[{path[-1]}]"
        return (
            file_stream(spark, declared_schema)
            .parquet(path)
            .select(*declared_schema.names)
        )

    def _checked_schema(self, spark: SparkSession, path: str) -> StructType:
        declared_schema = StructType.fromDDL(self.schema)
        try:
            mismatches = list(
                _find_schema_mismatches(
                    declared_schema, spark.read.parquet(path).schema
                )
            )
        except AnalysisException as error:
            # Treat a directory without files as an empty table.
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return declared_schema
            raise
        if mismatches:
            raise SchemaMismatch(
                f"{path} is not a {self.name} table: {'; '.join(mismatches)}"
            )
        return declared_schema


# In these five feeds, seq is the arrival order and ts is the producer's event time.
TRUCK_STATUSES = Table(
    "truck_statuses",
    "seq bigint, ts timestamp_ltz, truck_id string, mileage double, available boolean,"
    " location struct<city: string, country: string>",
)
LOGISTIC_TASKS = Table(
    "logistic_tasks", "seq bigint, ts timestamp_ltz, task_id string, city string"
)
LOCATION_MESSAGES = Table(
    "location_messages", "seq bigint, ts timestamp_ltz, payload string"
)
SUPPLY_COUNTS = Table(
    "supply_counts",
    "seq bigint, ts timestamp_ltz, fleet_size bigint, city string, country string",
)
DEMAND_COUNTS = Table(
    "demand_counts", "seq bigint, ts timestamp_ltz, required_fleet bigint, city string"
)

TRUCK_READINGS = Table(
    "truck_readings",
    "reading_id bigint, read_at timestamp_ltz, truck_id string, raw_mileage double, available boolean,"
    " city string, latitude double, longitude double",
)
TOPIC_LOG = Table(
    "topic_log",
    "topic string, log_partition int, log_offset bigint, ts timestamp_ltz, msg_key binary, msg_value binary,"
    " headers array<struct<key: string, value: binary>>",
)
SEND_RECEIPTS = Table(
    "send_receipts",
    "send_id bigint, producer string, topic string, sent_at timestamp_ltz, answered_at timestamp_ltz,"
    " log_partition int, log_offset bigint, error_text string",
)
CITIES = Table(
    "cities",
    "city string, country string, number_of_citizens int, description string, special_laws boolean,"
    " latitude double, longitude double",
)
STATUS_LOG = Table(
    "status_log",
    "log_partition int, log_offset bigint, ts timestamp_ltz, msg_value binary",
)
SCHEMA_REGISTRY = Table(
    "schema_registry",
    "schema_id bigint, subject string, version int, schema_text string",
)
FEED_DELIVERIES = Table(
    "feed_deliveries",
    "delivery_no bigint, delivered_at timestamp_ltz, status_seq bigint, task_seq bigint, position_seq bigint",
)


def file_stream(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader with no file age limit. By default Spark skips files over a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "100000000d")


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the output table ``name``, overwriting any previous run's data, and read it back."""
    with Folder(df.sparkSession, output_dir).replacing(name) as staging_path:
        df.write.parquet(staging_path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _find_schema_mismatches(
    declared_schema: StructType, stored_schema: StructType, prefix: str = ""
) -> Iterator[str]:
    for field in declared_schema:
        name = prefix + field.name
        expected_type = field.dataType
        if field.name not in stored_schema.names:
            yield f"column {name} is missing"
            continue
        actual_type = stored_schema[field.name].dataType
        if isinstance(expected_type, StructType) and isinstance(
            actual_type, StructType
        ):
            yield from _find_schema_mismatches(expected_type, actual_type, f"{name}.")
        elif (
            actual_type.simpleString() != expected_type.simpleString()
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            yield f"column {name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
