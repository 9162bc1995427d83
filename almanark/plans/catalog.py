"""Publishing a warehouse to the Spark catalog, where any session can query it by name without this library.

Tables are external and point only at committed directories, so readers never see a partial write and a new
version is published with a single location change. The log's location is a glob that also matches later appends,
so the log and its two views reflect each load without being republished.
"""

import posixpath
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, element_at, lit
from pyspark.sql.types import StructType

from almanark import schemas
from almanark.models import descriptions
from almanark.models.expectations import DECLARED_CHECKS
from almanark.models.staging import long_panel_sql
from almanark.models.wide import wide_panel_sql
from almanark.operators.joins import union_all
from almanark.plans.build import RELATION_KINDS, Outcome
from almanark.plans.warehouse import Warehouse
from almanark.sources.folder import Folder
from almanark.sources.literals import create_literal_df
from almanark.sources.table import Table

MODELS = tuple(name for name, kind in RELATION_KINDS.items() if kind != "seed")
MARTS = tuple(name for name, kind in RELATION_KINDS.items() if kind == "table")

# Maps each view to its query builder and source relation.
_VIEWS = {
    "stg_indicateurs": (long_panel_sql, "raw_data"),
    "int_indicateurs": (wide_panel_sql, "stg_indicateurs"),
}


def get_built_relations(results: Sequence[Outcome]) -> list[str]:
    """Return the relations that a build did not skip, whether or not their checks passed."""
    return [result.relation for result in results if result.status != "skipped"]


def publish(
    warehouse: Warehouse,
    namespace: str,
    names: Collection[str],
    log_location: str | None = None,
) -> None:
    """Publish the log and the named relations with their descriptions, replacing earlier versions.

    ``log_location`` is a path to plain Parquet data to publish instead of the warehouse's own log. A mart with
    pending merges is compacted first, since plain Parquet readers can't resolve them.
    """
    spark = warehouse.spark
    namespace_path = Folder(spark, f"{warehouse.location}/_catalog").absolute()
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(namespace_path)}"
    )
    if log_location is None:
        log = warehouse.raw_log()
        _publish_table(
            spark, namespace, "raw_data", _log_path_glob(log), log.read().schema
        )
    else:
        parquet_path = Folder(spark, log_location).absolute()
        _publish_table(
            spark,
            namespace,
            "raw_data",
            parquet_path,
            StructType.fromDDL(schemas.RAW_DATA),
        )

    for name in (name for name in RELATION_KINDS if name in names):
        if name in _VIEWS:
            build_query, source = _VIEWS[name]
            _publish_view(
                spark,
                namespace,
                name,
                build_query(_quote_identifier(namespace, source)),
            )
        else:
            table = warehouse.table(name)
            table.consolidate(max_pending=1)
            _publish_table(
                spark,
                namespace,
                name,
                Folder(spark, table.folders()[0]).absolute(),
                table.read().schema,
            )


def build_data_dictionary(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per column of the published models, with its catalog metadata, checks and null count."""
    column_metadata, count_dfs = [], []
    for model in MODELS:
        qualified_name = _quote_identifier(namespace, model)
        df, description = (
            spark.table(qualified_name),
            spark.catalog.getTable(qualified_name).description,
        )
        for position, field in enumerate(df.schema, 1):
            checks = (
                check
                for check in DECLARED_CHECKS
                if check.model == model and field.name in check.column.split(",")
            )
            check_names = ",".join(sorted(check.name for check in checks))
            data_type = field.dataType.simpleString()
            comment = field.metadata.get("comment")
            column_metadata.append(
                (
                    model,
                    field.name,
                    position,
                    data_type,
                    description,
                    comment,
                    check_names,
                )
            )
        null_counts = array(*(count_if(col(column).isNull()) for column in df.columns))
        count_dfs.append(
            df.agg(
                lit(model).alias("model"),
                count("*").alias("n_rows"),
                null_counts.alias("nulls"),
            )
        )
    metadata_df = create_literal_df(
        spark,
        column_metadata,
        "model string, column_name string, position int, data_type string, "
        "model_description string, column_description string, checks string",
    )
    joined = metadata_df.join(union_all(count_dfs), "model")
    return joined.withColumn("n_null", element_at("nulls", col("position"))).drop(
        "nulls"
    )


def get_published_sizes(
    spark: SparkSession, namespace: str, names: Sequence[str]
) -> dict[str, tuple[str, int]]:
    """Return each relation's type (``view`` or ``table``) and row count, queried in plain SQL from a new session."""
    session = spark.newSession()
    count_queries = (
        f"SELECT {_quote_literal(name)}, count(*) FROM {_quote_identifier(namespace, name)}"
        for name in names
    )
    views = {
        view.viewName
        for view in session.sql(
            f"SHOW VIEWS IN {_quote_identifier(namespace)}"
        ).collect()
    }
    row_counts = session.sql(" UNION ALL ".join(count_queries)).collect()
    return {
        name: ("view" if name in views else "table", n_rows)
        for name, n_rows in row_counts
    }


def _log_path_glob(log: Table) -> str:
    """Return a single path glob matching the log's snapshot and all later appends."""
    version, snapshot = log.base()
    paths = [
        Folder(log.spark, path).absolute()
        for path in (snapshot, log.appends_after(version))
        if path
    ]
    if len(paths) == 1:
        return paths[0]
    if not Folder(log.spark, snapshot).shares_store_with(
        Folder(log.spark, log.location)
    ):
        # A glob can't span two file systems, so copy a snapshot registered from another one into the warehouse.
        log.replace(log.read(), after=log.version())
        return _log_path_glob(log)
    root = posixpath.commonprefix(paths).rpartition("/")[0]
    return f"{root}/{{{','.join(path[len(root) + 1 :] for path in paths)}}}"


def _publish_table(
    spark: SparkSession, namespace: str, name: str, location: str, schema: StructType
) -> None:
    target = _quote_identifier(namespace, name)
    if spark.catalog.tableExists(target):
        if spark.catalog.getTable(target).tableType != "EXTERNAL":
            raise ValueError(
                f"{target} exists and is not an external table, so it is not replaced"
            )
        spark.sql(f"ALTER TABLE {target} SET LOCATION {_quote_literal(location)}")
        if spark.table(target).schema.simpleString() == schema.simpleString():
            return
        spark.sql(f"DROP TABLE {target}")
    columns = (
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{_comment_clause(field.name)}"
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE {target} ({', '.join(columns)}) USING parquet "
        f"COMMENT {_quote_literal(descriptions.RELATIONS[name])} LOCATION {_quote_literal(location)}"
    )


def _publish_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    columns = (
        f"{_quote_identifier(column)}{_comment_clause(column)}"
        for column in spark.sql(query).columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(namespace, name)} ({', '.join(columns)}) "
        f"COMMENT {_quote_literal(descriptions.RELATIONS[name])} AS {query}"
    )


def _comment_clause(column: str) -> str:
    return (
        f" COMMENT {_quote_literal(descriptions.COLUMNS[column])}"
        if column in descriptions.COLUMNS
        else ""
    )


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
