"""SQL as a source: a query over tables Spark can see, or over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_source(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run Spark SQL with the given DataFrames as its tables.

    They are temporary views only while the query is analysed: the session's
    own views of the same names are back afterwards.
    """
    views, catalog = views or {}, spark.catalog
    own = {name: spark.table(name) for name in views if catalog.tableExists(name) and catalog.getTable(name).isTemporary}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
    finally:
        for name in views:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)


def jdbc_source(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                partition_column: str | None = None, lower: int | None = None,
                upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read the result of a query from a database through JDBC.

    With a numeric ``partition_column`` and bounds, Spark splits the read
    into ``partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .load()
    )
