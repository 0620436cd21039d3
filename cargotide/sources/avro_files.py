"""Read and write Avro container files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cargotide.sources.folders import Folder

# The file format ships with Spark itself. Only the short name "avro" requires the optional package.
_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(
    df: DataFrame, output_dir: str, name: str, schema: dict, partition_by: Sequence[str]
) -> None:
    """Write ``df`` with this exact Avro schema, replacing previous output. Fails on nulls in non-nullable fields."""
    with Folder(df.sparkSession, output_dir).replacing(name) as staging_path:
        df.write.format(_FORMAT).option("avroSchema", json.dumps(schema)).partitionBy(
            *partition_by
        ).save(staging_path)


def read_avro(spark: SparkSession, path: str, schema: dict) -> DataFrame:
    return (
        spark.read.format(_FORMAT).option("avroSchema", json.dumps(schema)).load(path)
    )
