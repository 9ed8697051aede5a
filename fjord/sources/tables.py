"""Loading the raw Parquet tables of a data folder, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_FIELDS = [
    "review_id", "longitude", "latitude", "altitude", "review_date", "temperature",
    "rating", "user_id", "user_birthday", "user_nationality", "user_career", "user_income",
]

SCHEMAS = {
    "review_records": T.StructType(
        [T.StructField("record_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
        + [T.StructField(name, T.StringType()) for name in REVIEW_FIELDS]
    ),
    "points": T.StructType([T.StructField("point_id", T.LongType()),
                            T.StructField("line", T.StringType())]),
    "labeled_points": T.StructType([T.StructField("point_id", T.LongType()),
                                    T.StructField("split", T.StringType()),
                                    T.StructField("line", T.StringType())]),
    "feature_names": T.StructType([T.StructField("pos", T.IntegerType()),
                                   T.StructField("name", T.StringType()),
                                   T.StructField("value_id", T.IntegerType())]),
    "ego_edges": T.StructType([T.StructField("ego_id", T.LongType()),
                               T.StructField("from_id", T.LongType()),
                               T.StructField("to_id", T.LongType())]),
    "ego_node_flags": T.StructType([T.StructField("node_id", T.LongType()),
                                    T.StructField("ego_id", T.LongType()),
                                    T.StructField("flags", T.StringType())]),
    "ego_circles": T.StructType([T.StructField("ego_id", T.LongType()),
                                 T.StructField("circle_pos", T.IntegerType()),
                                 T.StructField("line", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
