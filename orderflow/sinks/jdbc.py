"""Keyed upserts into relational tables over JDBC.

Spark's JDBC writer only inserts. Each batch is therefore written in parallel by
the executors to a staging table (batched inserts, ``batchsize`` rows per round
trip; the writer replaces the table, so a replay starts it afresh), and then one
``MERGE`` statement on the database applies it: matching keys
get the batch's values, new keys are inserted. Rows must be unique per key
within a batch, which every caller guarantees by reducing first. The values are
absolute (latest row, total so far), so applying the same batch twice changes
nothing.

``merge_sql`` builds a standard SQL ``MERGE``, which was checked against embedded
Derby, and ``on_conflict_sql`` an ``INSERT ... ON CONFLICT`` for databases such as
PostgreSQL. Callers may pass a builder of their own.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.schema import TEXT_LIMITS

DEFAULT_BATCH_ROWS = 1000
DEFAULT_RETRIES = 5

# Derby's decimals have at most 31 digits, and its text comparison ignores trailing
# spaces. Keys then also hold the length of each text.
DERBY_DECIMAL_DIGITS = 31


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_type(field: T.StructField) -> str:
    """The column type; decimals must fit the database already."""
    t = field.dataType
    if isinstance(t, T.StringType):
        return f"VARCHAR({TEXT_LIMITS.get(field.name, 255)})"
    if isinstance(t, T.DoubleType):
        return "DOUBLE PRECISION"
    if isinstance(t, T.IntegerType):
        return "INTEGER"
    if isinstance(t, T.LongType):
        return "BIGINT"
    if isinstance(t, T.DateType):
        return "DATE"
    if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
        return "TIMESTAMP"
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    raise TypeError(f"no SQL type for {field.name}: {t.simpleString()}")


def create_table_sql(table: str, schema: T.StructType, keys: list[str]) -> str:
    """DDL for a keyed table with the column types of ``schema``."""
    columns = [
        f"{_quote(f.name)} {_sql_type(f)}{' NOT NULL' if f.name in keys else ''}" for f in schema.fields
    ]
    columns.append(f"PRIMARY KEY ({', '.join(_quote(k) for k in keys)})")
    return f"CREATE TABLE {_quote(table)} ({', '.join(columns)})"


def _staged(field: T.StructField, keys: list[str], table: str = "") -> str:
    """A column of the staging table. The JDBC writer's own type for text is often a large
    object, which only fits the target after a cast; keys are staged as what they are."""
    name = f"{table}{_quote(field.name)}"
    as_is = field.name in keys or not isinstance(field.dataType, T.StringType)
    return name if as_is else f"CAST({name} AS {_sql_type(field)})"


def merge_sql(table: str, staging: str, schema: T.StructType, keys: list[str]) -> str:
    """Standard ``MERGE`` of a staging table into the target by key."""
    columns = schema.fieldNames()
    staged = {f.name: _staged(f, keys, "s.") for f in schema.fields}
    on = " AND ".join(f"t.{_quote(k)} = {staged[k]}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{_quote(c)} = {staged[c]}" for c in values)
    names = ", ".join(_quote(c) for c in columns)
    inserted = ", ".join(staged[c] for c in columns)
    return (
        f"MERGE INTO {_quote(table)} t USING {_quote(staging)} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({inserted})"
    )


def on_conflict_sql(table: str, staging: str, schema: T.StructType, keys: list[str]) -> str:
    """The same upsert as :func:`merge_sql`, as ``INSERT ... ON CONFLICT``."""
    names = ", ".join(_quote(c) for c in schema.fieldNames())
    staged = ", ".join(_staged(f, keys) for f in schema.fields)
    update = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in schema.fieldNames() if c not in keys)
    return (
        f"INSERT INTO {_quote(table)} ({names}) SELECT {staged} FROM {_quote(staging)} "
        f"ON CONFLICT ({', '.join(_quote(k) for k in keys)}) DO UPDATE SET {update}"
    )


UPSERTS = {"merge": merge_sql, "on-conflict": on_conflict_sql}


class JdbcDatabase:
    """A database reached over JDBC from the driver (statements) and from the
    executors (bulk writes). ``upsert`` builds its upsert statement from a table, its
    staging table, schema and keys."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        upsert: Callable[[str, str, T.StructType, list[str]], str] = merge_sql,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.upsert = upsert
        self.derby = url.startswith("jdbc:derby:")

    def execute(self, sql: str, ignore_states: tuple[str, ...] = ()) -> None:
        """Runs one statement on a fresh connection from the driver."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            stmt = conn.createStatement()
            try:
                stmt.execute(sql)
            except Exception as exc:
                if not any(state in str(exc) for state in ignore_states):
                    raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def read(self, source: str, schema: T.StructType) -> DataFrame:
        """A table or parenthesised query as rows of ``schema``; wall times don't depend
        on the session's time zone."""
        reader = self.spark.read.option("preferTimestampNTZ", "true")
        rows = reader.jdbc(self.url, source, properties=self.properties)
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# SQL states for "table already exists" and "table does not exist" (Derby,
# PostgreSQL).
TABLE_EXISTS = ("X0Y32", "42P07")
TABLE_MISSING = ("42Y55", "42P01")


class JdbcKeyedTable:
    """A keyed table kept current by batch upserts."""

    def __init__(
        self,
        db: JdbcDatabase,
        table: str,
        schema: T.StructType,
        keys: list[str],
        batch_rows: int = DEFAULT_BATCH_ROWS,
        retries: int = DEFAULT_RETRIES,
    ):
        self.db = db
        self.table = table
        self.schema = schema
        self.batch_rows = batch_rows
        self.retries = retries
        texts = [k for k in keys if isinstance(schema[k].dataType, T.StringType)] if db.derby else []
        self.lengths = {f"{k}_length": k for k in texts}
        self.keys = [*keys, *self.lengths]
        digits = lambda t: T.DecimalType(min(t.precision, DERBY_DECIMAL_DIGITS), t.scale) if db.derby and isinstance(t, T.DecimalType) else t
        fields = [T.StructField(f.name, digits(f.dataType)) for f in schema.fields]
        self.stored = T.StructType(fields + [T.StructField(name, T.IntegerType()) for name in self.lengths])

    def create(self) -> None:
        """Creates the table if absent; run once, before any stream starts."""
        self.db.execute(create_table_sql(self.table, self.stored, self.keys), ignore_states=TABLE_EXISTS)

    def _retried(self, write: Callable[[], None]) -> None:
        for attempt in range(self.retries + 1):
            try:
                return write()
            except Exception:
                if attempt == self.retries:
                    raise
                time.sleep(min(2**attempt * 0.2, 5.0))

    def upsert(self, rows: DataFrame, batch_id: int, then: Callable[[str], None] | None = None) -> None:
        """Applies one batch of rows, unique per key, to the table. ``then`` is called
        with the name of the table that holds just this batch, before it is dropped."""
        staging = f"{self.table}_staging_{batch_id}"
        rows = rows.withColumns({name: F.length(key) for name, key in self.lengths.items()})
        texts = [f for f in self.stored.fields if f.name in self.keys and isinstance(f.dataType, T.StringType)]
        staged = (
            rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.stored.fields])
            .write.option("batchsize", str(self.batch_rows))
            .option("createTableColumnTypes", ", ".join(f"{f.name} {_sql_type(f)}" for f in texts))
            .mode("overwrite")
        )
        self._retried(lambda: staged.jdbc(self.db.url, _quote(staging), properties=self.db.properties))
        self._retried(lambda: self.db.execute(self.db.upsert(self.table, staging, self.stored, self.keys)))
        if then is not None:
            then(staging)
        self.db.execute(f"DROP TABLE {_quote(staging)}", ignore_states=TABLE_MISSING)

    def read(self) -> DataFrame:
        return self.db.read(_quote(self.table), self.schema)

    def read_like(self, staging: str, column: str) -> DataFrame:
        """The rows whose ``column`` also occurs in the table ``staging``."""
        name = _quote(column)
        wanted = f"(SELECT DISTINCT {name} FROM {_quote(staging)}) s"
        query = f"SELECT t.* FROM {wanted} JOIN {_quote(self.table)} t ON t.{name} = s.{name}"
        return self.db.read(f"({query}) matching_rows", self.schema)
