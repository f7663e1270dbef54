"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a query plan literal. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema).toNullable()
    records_json = json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    return spark.tvf.inline(
        from_json(lit(records_json), ArrayType(struct_type), {"mode": "FAILFAST"})
    )
