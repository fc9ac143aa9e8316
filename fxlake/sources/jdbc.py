"""Publishing tables to a relational database over JDBC and reading them back.

Connection settings come from the caller and are never logged or shown:
:class:`Connection` hides its password from ``repr``. Writes run in parallel
batches from the executors (``numPartitions`` connections, ``batchsize`` rows
per round trip). Read-backs can be split over a numeric or date column.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    properties: dict = field(default_factory=dict, repr=False)
    ping_sql: str = "SELECT 1"

    def options(self) -> dict:
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts

    def __repr__(self) -> str:
        return "Connection(<hidden>)"


def check(spark: SparkSession, conn: Connection) -> None:
    """Fail fast when the database cannot be reached, before anything is written."""
    spark.read.format("jdbc").options(**conn.options()).option("query", conn.ping_sql).load().collect()


def publish(df: DataFrame, conn: Connection, table: str, num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Replace the database table ``table`` with the rows of ``df``.

    ``truncate`` keeps the table definition and its grants where the database
    allows it; otherwise Spark drops and recreates it.
    """
    (
        df.write.format("jdbc").options(**conn.options())
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .mode("overwrite")
        .save()
    )


def read_published(
    spark: SparkSession,
    conn: Connection,
    table: str,
    partition_column: str | None = None,
    lower=None,
    upper=None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a published table back, split over ``partition_column`` when bounds are given."""
    reader = spark.read.format("jdbc").options(**conn.options()).option("dbtable", table).option("fetchsize", str(fetch_size))
    if partition_column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_query(spark: SparkSession, conn: Connection, sql: str) -> DataFrame:
    """Rows of a query evaluated by the database itself."""
    return spark.read.format("jdbc").options(**conn.options()).option("query", sql).load()


def table_exists(spark: SparkSession, conn: Connection, table: str) -> bool:
    """Whether the database's standard catalog lists ``table``, which may carry a schema name."""
    schema, _, name = table.replace('"', "").rpartition(".")
    in_schema = f" AND LOWER(table_schema) = '{schema.lower()}'" if schema else ""
    sql = f"SELECT COUNT(*) AS n FROM information_schema.tables WHERE LOWER(table_name) = '{name.lower()}'{in_schema}"
    return int(read_query(spark, conn, sql).first()[0]) > 0


def published_rows(spark: SparkSession, conn: Connection, table: str) -> int:
    """Row count of a database table (0 when it does not exist), counted by the database."""
    if not table_exists(spark, conn, table):
        return 0
    return int(read_query(spark, conn, f"SELECT COUNT(*) AS n FROM {table}").first()[0])


def swap_statements(names: list[str]) -> list[str]:
    """SQL that puts each staging table in the place of the table it is named after."""
    return [sql for name in names for sql in (f"DROP TABLE IF EXISTS {name}", f"ALTER TABLE {name}_next RENAME TO {name.rpartition('.')[2]}")]


def execute(spark: SparkSession, conn: Connection, statements: list[str]) -> None:
    """Run statements in one transaction: all take effect, or none."""
    properties = spark._jvm.java.util.Properties()
    options = conn.options()
    if "driver" in options:
        spark._jvm.java.lang.Class.forName(options["driver"])
    for name, value in options.items():
        if name not in ("url", "driver"):
            properties.setProperty(name, str(value))
    session = spark._jvm.java.sql.DriverManager.getConnection(options["url"], properties)
    try:
        session.setAutoCommit(False)
        for sql in statements:
            session.createStatement().execute(sql)
        session.commit()
    except Exception:
        session.rollback()
        raise
    finally:
        session.close()


def publish_tables(
    spark: SparkSession, conn: Connection, tables: dict[str, DataFrame], num_partitions: int = 8
) -> DataFrame:
    """Check the connection, replace all named tables at once, and report the rows each holds afterwards.

    Each table is loaded in parallel under the name ``<table>_next``. Only when
    all are complete do they take the place of the earlier ones, in a single
    transaction, so a failed load leaves every published table as it was. The
    database must be able to undo changes to table definitions.
    """
    check(spark, conn)
    for name, df in tables.items():
        publish(df, conn, f"{name}_next", num_partitions)
    execute(spark, conn, swap_statements(list(tables)))
    counts = [(name, published_rows(spark, conn, name)) for name in tables]
    return spark.createDataFrame(counts, "table_name string, published_rows bigint")


def compare_rows(source: DataFrame, published: DataFrame) -> DataFrame:
    """Compare two tables as wholes, in one row: source_rows, published_rows, missing_rows, extra_rows and matches.

    Rows count as often as they occur, NULL equals NULL, and order plays no
    part. Letter case of column names doesn't matter; other columns never match.
    """
    names = [name.lower() for name in source.columns]
    same = sorted(names) == sorted(name.lower() for name in published.columns)
    sides = [(source.toDF(*names), 1), (published.toDF(*[name.lower() for name in published.columns]), -1)]
    signed = [df.select(*(names if same else []), F.lit(sign).alias("_side")) for df, sign in sides]
    by_row = signed[0].unionByName(signed[1]).groupBy(*(names if same else ["_side"])).agg(
        F.count_if(F.col("_side") > 0).alias("_s"), F.count_if(F.col("_side") < 0).alias("_p"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    missing, extra = total(F.greatest(F.col("_s") - F.col("_p"), F.lit(0))), total(F.greatest(F.col("_p") - F.col("_s"), F.lit(0)))
    return by_row.agg(total("_s").alias("source_rows"), total("_p").alias("published_rows"), missing.alias("missing_rows"), extra.alias("extra_rows")).withColumn(
        "matches", F.lit(same) & (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))


def reconcile(spark: SparkSession, conn: Connection, sources: dict[str, DataFrame]) -> DataFrame:
    """Per published table: source rows, published rows and whether they match."""
    rows = []
    for name, df in sources.items():
        source_rows = df.count()
        published = published_rows(spark, conn, name)
        rows.append((name, source_rows, published, source_rows == published))
    return spark.createDataFrame(rows, "table_name string, source_rows bigint, published_rows bigint, matches boolean")


def duplicate_audit_published(
    spark: SparkSession, conn: Connection, table: str, key: tuple[str, ...], split_by: str = "date"
) -> DataFrame:
    """Rows, distinct keys and surplus duplicates of a published table, read back in parallel ranges of ``split_by``."""
    from fxlake.operators.quality import duplicate_audit

    low, high = read_query(spark, conn, f"SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}").first()
    rows = read_published(spark, conn, table, split_by, low, high)
    return duplicate_audit(rows.select(*[F.col(k) for k in key]), key)
