"""The job that hands order lines to other programs as text files and loads them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyfold.sources.delimited import stage_parsed
from keyfold.sources.exchange import read_exchange, write_exchange
from keyfold.sources.tables import read_table
from keyfold.sources.workspace import fresh_folder

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("l_orderkey", T.LongType(), nullable=False),
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_suppkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
        T.StructField("l_quantity", T.DoubleType()),
        T.StructField("l_extendedprice", T.DoubleType()),
        T.StructField("l_discount", T.DoubleType()),
        T.StructField("l_tax", T.DoubleType()),
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        T.StructField("l_shipdate", T.TimestampNTZType()),
    ]
)


def exchange_table(df: DataFrame, schema: T.StructType, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` as text below ``folder``, load it from there and return its rows and the quarantine.

    Both are also kept as a table beside the text files.
    """
    write_exchange(df.select(*schema.names), f"{folder}/text")
    good, bad = stage_parsed(read_exchange(df.sparkSession, f"{folder}/text", schema), f"{folder}/loaded")
    return good.select(*schema.names), bad


def order_lines_text_exchange_job(spark: SparkSession, folder: str) -> DataFrame:
    """All order lines as they come back from their text files."""
    out = fresh_folder(spark, "order_lines")
    return exchange_table(read_table(spark, folder, "lineitem"), ORDER_LINE_SCHEMA, out)[0]


ORDER_LINES_TEXT_EXCHANGE_JOB_SQL = """
SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber, l_quantity, l_extendedprice, l_discount, l_tax,
       l_returnflag, l_linestatus, l_shipdate
FROM lineitem
"""
