"""Read typed rows from a SQL endpoint over JDBC, in parallel ranges.

``read_jdbc`` runs a query (or reads a table) on a remote warehouse. Given a
numeric ``partition_column`` and its bounds, Spark splits the read into
``num_partitions`` range queries that run in parallel tasks, so a large table is
not pulled through one connection. The JDBC driver jar for the endpoint must be
on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str | None = None,
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    driver: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """The reader options for one JDBC read; validates the parallel-range settings."""
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    opts: dict[str, str] = {"url": url, "fetchsize": str(fetch_size)}
    if driver:
        opts["driver"] = driver
    ranged = partition_column is not None
    if ranged:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        # Spark's range split needs a table expression, so a query becomes a subquery.
        opts["dbtable"] = table if table is not None else f"({query}) AS q"
        opts.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    elif table is not None:
        opts["dbtable"] = table
    else:
        opts["query"] = query
    opts.update(extra or {})
    return opts


def read_jdbc(spark: SparkSession, url: str, **kwargs) -> DataFrame:
    """Run SQL against the endpoint and return the rows as a DataFrame (see :func:`jdbc_options`)."""
    return spark.read.format("jdbc").options(**jdbc_options(url, **kwargs)).load()
