"""Conform DataFrames to a declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType, TimestampType

from adtally.functions.times import zoned_to_utc
from adtally.schemas import TIMESTAMP_NTZ


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Zoned timestamps are converted to UTC."""
    selected = df.selectExpr(*[f"`{name}`" for name in schema.names])

    def cast_column(name: str, source_type: DataType, target_type: DataType) -> Column:
        return (
            zoned_to_utc(name)
            if (source_type, target_type) == (TimestampType(), TIMESTAMP_NTZ)
            else col(name).cast(target_type)
        )

    casts = {
        field.name: cast_column(field.name, source_field.dataType, field.dataType)
        for field, source_field in zip(schema, selected.schema, strict=True)
        if source_field.dataType != field.dataType
    }
    return selected.withColumns(casts) if casts else selected
