"""Append-only JDBC sink for relational database tables."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, replace

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.ordered import quantile_slices, with_running_aggregate
from deskpulse.session import is_local_mode
from deskpulse.workspace import materialize

JDBC_URL_CONFIG_KEY = "spark.deskpulse.jdbcUrl"
MAX_APPEND_ATTEMPTS = 3

_log = logging.getLogger(__name__)


@contextmanager
def database_address(spark: SparkSession, url: str | None = None) -> Iterator[str]:
    """Yield ``url`` or the session's JDBC URL. In local mode, fall back to a temporary in-memory Derby database."""
    url = url or spark.conf.get(JDBC_URL_CONFIG_KEY, None)
    if url:
        yield url
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Pass a JDBC address that every executor can reach, or set {JDBC_URL_CONFIG_KEY}."
        )
    _log.warning(
        "No JDBC address is given; rows go to an embedded database that is dropped afterwards."
    )
    # Derby would otherwise leave its log in the working directory.
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", os.devnull)
    embedded_url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield f"{embedded_url};create=true"
    finally:
        # Derby reports a successful drop with an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{embedded_url};drop=true")


@dataclass(frozen=True)
class JdbcTable:
    """The table ``name`` at the JDBC ``url``, with the integer primary key ``key``.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str
    name: str
    schema: str
    key: str
    connections: int = 8

    def create_if_missing(self) -> None:
        """Create the table and its primary key if they do not exist, using the database dialect's column types."""
        try:
            self.spark.createDataFrame([], self.schema).limit(0).write.jdbc(
                self.url, self.name, "errorifexists"
            )
        except AnalysisException as error:
            if "already exists" not in str(error):
                raise
        self._add_missing_primary_key()

    def highest_key(self) -> int:
        """Return the maximum primary key value, or 0 if the table is empty."""
        query = f"SELECT MAX({self._dialect().quoteIdentifier(self.key)}) AS highest FROM {self.name}"
        return (
            self.spark.read.load(format="jdbc", url=self.url, query=query).collect()[0][
                0
            ]
            or 0
        )

    def read(self, low: int, high: int) -> DataFrame:
        """Read rows with keys from ``low`` to ``high`` inclusive, partitioned by key range."""
        df = self.spark.read.jdbc(
            self.url, self.name, self.key, low, high, self.connections, properties={}
        )
        return df.filter(F.col(self.key).between(low, high))

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not in the table. ``df`` must have unique keys and is evaluated more than once.

        Each task commits independently. If an executor is lost just after committing, the retried task fails with a
        primary key violation; the append is then retried with the rows that are still missing.
        """
        self.create_if_missing()
        low, high = df.agg(F.min(self.key), F.max(self.key)).first()
        if low is None:
            return
        existing_df = self.read(low, high)
        options = {"numPartitions": str(self.connections), "batchsize": "10000"}
        for attempt in range(1, MAX_APPEND_ATTEMPTS + 1):
            # Materialize before inserting so that the table read never blocks on this job's own locks.
            new_df = materialize(
                df.select(*existing_df.columns).join(
                    existing_df.select(self.key), self.key, "left_anti"
                )
            )
            try:
                new_df.write.jdbc(self.url, self.name, "append", options)
                return
            except Py4JJavaError:
                if attempt == MAX_APPEND_ATTEMPTS:
                    raise
                _log.warning(
                    "Append to %s failed in attempt %d; retrying with the missing rows.",
                    self.name,
                    attempt,
                )

    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _add_missing_primary_key(self) -> None:
        """Add the primary key if it is missing.

        Spark's writer cannot declare constraints, so an interrupted job may have created the table without one.
        """
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap({"url": self.url, "dbtable": self.name})
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            metadata = connection.getMetaData()
            name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name
            )
            schema, _, table = (
                name.lower() if metadata.storesLowerCaseIdentifiers() else name
            ).rpartition(".")
            with closing(
                metadata.getPrimaryKeys(None, schema or None, table)
            ) as key_columns:
                has_primary_key = key_columns.next()
            if not has_primary_key:
                quoted_key = self._dialect().quoteIdentifier(self.key)
                connection.createStatement().execute(
                    f"ALTER TABLE {self.name} ADD PRIMARY KEY ({quoted_key})"
                )


def reserve_ids(
    table: JdbcTable, owners: DataFrame, owner_col: str, count: int
) -> DataFrame:
    """Reserve ``count`` IDs in ``table`` per distinct integer in ``owner_col``, returning each owner's ``last_id``.

    New owners are allocated IDs above all existing or reserved ones. Reservations are persisted in the same database
    before use, so reruns assign each owner the same IDs.
    """
    schema = f"last_id bigint not null, {owner_col} bigint"
    reservation_table = replace(
        table, name=f"{table.name}_ids", schema=schema, key="last_id"
    )
    for required_table in (table, reservation_table):
        required_table.create_if_missing()
    max_id = max(table.highest_key(), reservation_table.highest_key())
    owners = materialize(owners.select(owner_col).distinct())
    low, high = owners.agg(F.min(owner_col), F.max(owner_col)).first()
    existing_df = materialize(
        reservation_table.read(0, max_id).filter(F.col(owner_col).between(low, high))
    )
    new_df = materialize(
        owners.join(existing_df, owner_col, "left_anti").withColumn(
            "last_id", F.lit(count).cast("bigint")
        )
    )
    offsets = with_running_aggregate(
        new_df, [], quantile_slices(new_df, owner_col), [owner_col], "last_id", F.sum
    )
    new_reservations = materialize(
        offsets.withColumn("last_id", F.col("last_id") + max_id)
    )
    reservation_table.insert_new(new_reservations)
    return existing_df.unionByName(new_reservations)
