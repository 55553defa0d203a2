"""Parallel reads of a caller-given SQL query from a warehouse over JDBC.

The query is wrapped as a derived table so Spark can split it into
``num_partitions`` range predicates on ``partition_column``; each executor
task then reads one slice over its own connection.  Connection details
(URL, user, password) always come from the caller, never from this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def warehouse_query_options(url: str, query: str, partition_column: str | None = None,
                            lower_bound: int | None = None, upper_bound: int | None = None,
                            num_partitions: int | None = None, fetch_size: int = 10_000,
                            properties: dict | None = None) -> dict[str, str]:
    """JDBC reader options for a parallel read of ``query``."""
    if not query.strip():
        raise ValueError("query is empty")
    opts = {"url": url, "fetchsize": str(fetch_size)}
    body = query.strip().rstrip(";")
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        if upper_bound < lower_bound:
            raise ValueError("upper_bound is below lower_bound")
        opts.update({
            "dbtable": f"({body}) AS warehouse_query",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    else:
        opts["query"] = body
    for k, v in (properties or {}).items():
        opts[k] = str(v)
    return opts


def read_warehouse_query(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """Read the result of ``query`` into the cluster (see ``warehouse_query_options``)."""
    return spark.read.format("jdbc").options(**warehouse_query_options(url, query, **kwargs)).load()
