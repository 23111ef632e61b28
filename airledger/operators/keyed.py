"""Per-key row selection and schema alignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, lit

from airledger.schemas import Schema


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark also applies a literal ``row_number`` limit of up to 1000 before the shuffle, so each
    task shuffles at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n:d}")


def last_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values. Nulls rank lowest."""
    return top_n_per_key(df, key, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def repartition_by_key_range(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition evenly on a high-cardinality key ahead of a per-key operation.

    That operation then sorts once instead of also sorting each input split. A device's rows stay
    together, so they compress far better than with hash partitioning. The input is scanned twice,
    first to sample the range boundaries.
    """
    return df.repartitionByRange(*key)


def fill_missing_columns(
    df: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add missing columns from the single stored row for each key, or null if there is none."""
    by_key = Window.partitionBy(*key)
    missing_cols = [name for name in stored.columns if name not in df.columns]
    fill_exprs = {
        name: first(name, ignorenulls=True).over(by_key) for name in missing_cols
    }
    existing = stored.select(*key, *missing_cols).dropna(subset=list(key))
    combined = df.withColumn("_own", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return (
        repartition_by_key_range(combined, key)
        .withColumns(fill_exprs)
        .filter("_own")
        .drop("_own")
    )


def conform_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, adding missing ones as typed nulls."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_cols else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
