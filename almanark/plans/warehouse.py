"""Warehouse layout: a directory with one table per relation, plus views over those tables."""

from pyspark.sql import DataFrame, SparkSession

from almanark import schemas
from almanark.models.staging import VERSION_ORDER, long_panel
from almanark.models.wide import wide_panel
from almanark.sources.keyed import KeyedTable
from almanark.sources.raw_log import RawLog, open_raw_log
from almanark.sources.table import Table, list_tables

# Merge keys for the tables updated by incremental jobs.
_MERGE_KEYS = {
    "fact_valeurs": schemas.FACT_KEY,
    "fct_indicateurs_ml": schemas.COUNTRY_YEAR_KEY,
    "feature_inputs": schemas.COUNTRY_YEAR_KEY,
    "dim_annee": ("annee_id",),
    "dim_pays": ("pays_id",),
    "built_panel": schemas.OBSERVATION_KEY,
    "current_panel": schemas.OBSERVATION_KEY,
    "revision_alerts": (*schemas.OBSERVATION_KEY, "inserted_at"),
    "fetch_status": schemas.FETCH_KEY,
    "fetch_health": ("window_start",),
}


class Warehouse:
    """Tables stored under one root location. Published relations can be queried by name with ``spark.sql``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def table(self, name: str) -> Table:
        if name in _MERGE_KEYS:
            return self.keyed_table(name)
        if name == "raw_data":
            return self.raw_log()
        return Table(
            self.spark,
            f"{self.location}/{name}",
            schemas.PAGES if name == "api_pages" else None,
        )

    def keyed_table(self, name: str) -> KeyedTable:
        version_order = VERSION_ORDER if name == "current_panel" else ()
        return KeyedTable(
            self.spark,
            f"{self.location}/{name}",
            _MERGE_KEYS[name],
            version_order=version_order,
        )

    def raw_log(self, history: str | None = None, grow: bool = False) -> RawLog:
        """Open the raw log, seeding a new one from the Parquet data at ``history``; ``grow`` enables schema evolution."""
        return open_raw_log(self.spark, f"{self.location}/raw_data", history, grow)

    def stream_state(self, job_name: str) -> str:
        """Return the directory for a streaming job's checkpoint and internal tables."""
        return f"{self.location}/streams/{job_name}"

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register the DataFrame as a temporary view and return the view."""
        df.createOrReplaceTempView(name)
        return self.spark.table(name)

    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, register it as a temporary view and return the stored data."""
        return self.publish_view(name, self.table(name).replace(df))

    def attach(self) -> list[str]:
        """Register the stored tables and the two panel views in this session, and return their names."""
        relations = {
            name: self.table(name).read()
            for name in list_tables(self.spark, self.location)
        }
        if "raw_data" in relations:
            relations["stg_indicateurs"] = long_panel(relations["raw_data"])
            relations["int_indicateurs"] = wide_panel(relations["stg_indicateurs"])
        for name, df in relations.items():
            self.publish_view(name, df)
        return sorted(relations)
