"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

RECIPIENTS_PER_SALT_BUCKET = 256


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split skewed partitions.

    Spark broadcasts the lookup table if it is small enough. Otherwise, skew join optimization
    applies only if both sides come directly from a shuffle, and a table just aggregated by the
    join key is not reshuffled. Adding the key's hash to the join key forces that shuffle without
    changing the result.
    """
    key_hash = F.hash(*key)
    df, lookup = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return df.join(lookup, [*key, "_key_hash"], how).drop("_key_hash")


def salt_bucket_count() -> Column:
    """Return an aggregate for ``lanes``, the number of salt buckets a key's recipients need."""
    return expr(f"int(ceil(count(*) / {RECIPIENTS_PER_SALT_BUCKET})) AS lanes")


def salted_join(
    recipients: DataFrame, items: DataFrame, key: Sequence[str], deal_by: Sequence[str]
) -> DataFrame:
    """Join recipients to items on ``key``, salting only the hot keys.

    Both sides must have the key's salt bucket count in ``lanes``. Recipients are hashed into
    buckets by ``deal_by`` and items are replicated to every bucket, which limits how many of a
    key's recipients one task handles. The partition count is fixed because the inputs are far
    smaller than the output, and Spark would otherwise coalesce them into a few tasks.
    """
    join_key = [*key, "lane"]
    num_partitions = int(
        recipients.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def salt_and_repartition(df: DataFrame, salt: str) -> DataFrame:
        return (
            df.withColumn("lane", expr(salt))
            .drop("lanes")
            .repartition(num_partitions, *join_key)
        )

    salted = salt_and_repartition(
        recipients, f"pmod(hash({', '.join(deal_by)}), lanes)"
    )
    replicated = salt_and_repartition(items, "explode(sequence(0, lanes - 1))")
    return salted.join(replicated.hint("merge"), join_key).drop("lane")
