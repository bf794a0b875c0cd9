"""Register Parquet files as external tables in the Spark catalog so that they can be queried by name."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession


def derive_database_name(prefix: str, directory: str) -> str:
    """Return a database name that is unique to `directory` and stable across sessions."""
    return f"{prefix}_{hashlib.sha256(directory.encode()).hexdigest()[:12]}"


def quote_sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database of external tables. `home` is the dedicated, empty location used when creating it."""

    spark: SparkSession
    name: str
    home: str

    def qualify(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualify(table))

    def register(
        self, table: str, location: str, schema: str, comment: str = ""
    ) -> str:
        """Create an external table at `location` if it does not exist, and return its qualified name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {quote_sql_literal(self.home)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualify(table)} ({schema}) USING parquet "
            f"COMMENT {quote_sql_literal(comment)} LOCATION {quote_sql_literal(location)}"
        )
        return self.qualify(table)

    def point(self, table: str, location: str, schema: str, comment: str) -> None:
        """Create the table or atomically update its location, so readers see either the old data or the new."""
        if self.has(table):
            self.spark.sql(
                f"ALTER TABLE {self.qualify(table)} SET LOCATION {quote_sql_literal(location)}"
            )
        else:
            self.register(table, location, schema, comment)
