"""Table-level audits: column profiling, previews and drift detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, lit, when

from spectadeck.operators.joins import union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum string length for every column.

    Each table is scanned once. Values are counted with map-side partial aggregation, so frequent
    values and nulls cause no skew and distinct values are distributed across the cluster.
    """
    columns = [
        (table_name, column_name, sql_type)
        for table_name, df in tables.items()
        for column_name, sql_type in df.dtypes
    ]

    def unpivot_table(table_name: str) -> DataFrame:
        stack_args = [
            f"{index}, {_as_number_or_text(name, sql_type)}"
            for index, (source_table, name, sql_type) in enumerate(columns)
            if source_table == table_name
        ]
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_no, number, text)"
        return tables[table_name].selectExpr(stack_expr)

    is_null = expr("number IS NULL AND text IS NULL")
    column_stats = (
        union_all(map(unpivot_table, tables))
        .groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(length("text")).alias("longest_text"),
        )
    )
    values_sql = ", ".join(
        str((index, *column)) for index, column in enumerate(columns)
    )
    column_metadata = column_stats.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS names(column_no, table_name, column_name, sql_type)"
    )
    count_columns = ["row_count", "null_count", "distinct_count"]
    return (
        column_metadata.join(column_stats, "column_no", "left")
        .fillna(0, subset=count_columns)
        .select(
            "table_name",
            "column_name",
            *count_columns,
            expr("if(sql_type = 'string', longest_text, NULL)").alias("longest_text"),
        )
    )


def preview(df: DataFrame, key_columns: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows in key order, so the preview is deterministic."""
    return df.orderBy(*key_columns).limit(num_rows)


def detect_drift(
    snapshot: DataFrame, current: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Find groups whose rows differ between a snapshot and the current table, counting duplicates.

    `drift` is 'missing' (not in the snapshot), 'obsolete' (only in the snapshot) or 'changed'.
    """
    combined = snapshot.withColumn("in_copy", lit(True)).unionByName(
        current.withColumn("in_copy", lit(False))
    )
    group_counts = (
        combined.groupBy(*snapshot.columns)
        .agg(
            count_if("in_copy").alias("copy_rows"),
            count_if(~col("in_copy")).alias("current_rows"),
        )
        .groupBy(*group_by)
        .agg(
            expr("any(copy_rows != current_rows)").alias("differs"),
            F.sum("copy_rows").alias("copy_rows"),
            F.sum("current_rows").alias("current_rows"),
        )
    )
    drift_type = (
        when(col("copy_rows") == 0, "missing")
        .when(col("current_rows") == 0, "obsolete")
        .otherwise("changed")
    )
    return group_counts.where("differs").select(
        *group_by, drift_type.alias("drift"), "copy_rows", "current_rows"
    )


def _as_number_or_text(name: str, sql_type: str) -> str:
    """Build SQL that losslessly encodes a column as (number, text), with at most one non-null."""
    if sql_type == "timestamp":
        return f"unix_micros(`{name}`), CAST(NULL AS string)"
    if sql_type in ("boolean", "tinyint", "smallint", "int", "bigint"):
        return f"CAST(`{name}` AS bigint), CAST(NULL AS string)"
    return f"CAST(NULL AS bigint), CAST(`{name}` AS string)"
