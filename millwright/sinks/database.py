"""Read and write relational databases over JDBC."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.schemas import LogSpec
from millwright.session import is_local

SETTINGS_PREFIX = "spark.millwright.jdbc."

# Hints for the standard SQLSTATE classes that indicate a misconfigured connection.
CONNECTION_ERROR_HINTS = {
    "08": "the server cannot be reached, the database does not exist or no JDBC jar handles the URL",
    "28": "the user name or password is wrong",
    "3D": "the database does not exist",
    "42": "the database does not exist or may not be used",
}


class DatabaseError(RuntimeError):
    """Raised when the database is unusable or its contents do not match the loaded data."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL and additional Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` caps the concurrent read or write tasks per table to limit the load on the server.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Database | None:
        """Build a database from the ``url`` setting, using the rest as options. Returns None if ``url`` is absent."""
        options = {key: str(value) for key, value in settings.items()}
        return cls(options.pop("url"), options) if "url" in options else None

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.millwright.jdbc.url``; other keys with that prefix are its options."""
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        return cls.from_settings(
            {
                key.removeprefix(SETTINGS_PREFIX): value
                for key, value in jdbc_conf.items()
            }
        )

    @property
    def declares_lengths(self) -> bool:
        """Whether string columns use ``VARCHAR(n)``. False for Derby, which rejects Spark's nulls for that type."""
        return not self.url.startswith("jdbc:derby:")

    def check_connection(self, spark: SparkSession) -> None:
        """Open a test connection the way Spark tasks do. The failure message does not include credentials."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "dbtable": "unused"}
        )
        try:
            options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
            dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            dialect.createConnectionFactory(options).apply(-1).close()
        except (Py4JJavaError, PySparkException) as error:
            raise DatabaseError(
                f"Cannot connect to the database: {_diagnose_error(error)}."
            ) from error

    def replace_table(self, log: LogSpec, df: DataFrame) -> None:
        """Drop and recreate the log's typed table, then batch insert the rows by column name."""
        options = {"batchsize": self.batch_size, "numPartitions": self.connections}
        if self.declares_lengths:
            column_types = [
                f"{name} VARCHAR({limit})" for name, limit in log.limits.items()
            ]
            options["createTableColumnTypes"] = ", ".join(column_types)
        df.write.options(**{**options, **self.options}).jdbc(
            self.url, log.name, mode="overwrite"
        )

    def count_rows_and_nulls(
        self, spark: SparkSession, log: LogSpec
    ) -> tuple[int, int]:
        """Return the row and null counts, pushing the aggregation down to avoid transferring the table."""
        count_exprs = ", ".join(
            f"COUNT({self._quoted(name)}) AS FILLED_{name}" for name in log.columns
        )
        row_count, *non_null_counts = self._ask(
            spark, f"SELECT COUNT(*) AS ALL_ROWS, {count_exprs} FROM {log.name}"
        ).first()
        return int(row_count), int(
            row_count * len(non_null_counts) - sum(non_null_counts)
        )

    def read_table(self, spark: SparkSession, log: LogSpec) -> DataFrame:
        """Read the log's table in parallel, partitioned into date ranges with similar row counts.

        Only the required columns are fetched. Grouping them is left to Spark because string collation differs
        between databases. This method collects only one count per day to the driver.
        """
        date_col = self._quoted(log.date_column)
        count_query = f"SELECT {date_col}, COUNT(*) AS DAY_ROWS FROM {log.name} WHERE {date_col} IS NOT NULL GROUP BY {date_col}"
        bounds = [
            f"'{bound}'"
            for bound in _compute_partition_bounds(
                sorted(self._ask(spark, count_query).collect()), self.connections
            )
        ]
        lower_filters = [f"{date_col} > {bound}" for bound in bounds]
        upper_filters = [f"{date_col} <= {bound}" for bound in bounds]
        not_null = f"{date_col} IS NOT NULL"
        predicates = [
            f"{date_col} IS NULL",
            *map(
                " AND ".join,
                zip([not_null, *lower_filters], [*upper_filters, not_null]),
            ),
        ]
        options = {"fetchsize": str(self.batch_size), **self.options}
        df = spark.read.jdbc(
            self.url, log.name, predicates=predicates, properties=options
        )
        return df.select(
            *[
                F.col(column.name).cast(column.type).alias(column.name)
                for column in log.fields
            ]
        )

    def _ask(self, spark: SparkSession, query: str) -> DataFrame:
        return spark.read.format("jdbc").load(url=self.url, query=query, **self.options)

    def _quoted(self, column: str) -> str:
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else f'"{column}"'
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new in-memory Derby database for trial loads. It is local to this process and dropped on exit."""
    if not is_local(spark):
        raise DatabaseError(
            f"On a cluster, name a database that executors can reach in {SETTINGS_PREFIX}url."
        )
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:trial{uuid4().hex}"
    try:
        yield Database(url, {"create": "true"}, connections=2)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(DatabaseError):
            Database(url, {"drop": "true"}).check_connection(spark)


def _compute_partition_bounds(
    daily_counts: list[tuple[date, int]], num_partitions: int
) -> list[date]:
    """Return the inclusive upper bounds of evenly sized partitions, except the last; skew may yield fewer."""
    cumulative_counts = list(accumulate(count for _, count in daily_counts))
    targets = (
        [i * cumulative_counts[-1] / num_partitions for i in range(1, num_partitions)]
        if cumulative_counts
        else []
    )
    return sorted(
        {daily_counts[bisect_left(cumulative_counts, target)][0] for target in targets}
    )


def _diagnose_error(error: Exception) -> str:
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        sql_state = cause.getSQLState() if "getSQLState" in dir(cause) else None
        if sql_state and sql_state[:2] in CONNECTION_ERROR_HINTS:
            return CONNECTION_ERROR_HINTS[sql_state[:2]]
        cause = cause.getCause()
    return "check the URL, the options and that the database's JDBC jar is on the class path"
