"""Check that range-partitioned scans and salted joins match their single-task equivalents."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from airledger.operators import joins
from airledger.operators.ordering import (
    split_into_ranges,
    with_row_numbers,
    with_running_aggregates,
)
from airledger.session import configure
from tests.builders import make_df
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture
def rows(spark):
    rng = Random(5)
    records = (
        {
            "key": rng.choice(["hot"] * 6 + ["a", "b", None]),
            "place": i**3,
            "value": rng.choice([None, rng.randrange(100)]),
        }
        for i in range(600)
    )
    return make_df(spark, {"key": "string", "place": "bigint", "value": "int"}, records)


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_native_window(rows, include_current):
    aggregates = {
        agg_fn.__name__: (agg_fn, col("value")) for agg_fn in (F.sum, F.min, F.max)
    }
    partitioned_df, slice_id = split_into_ranges(rows, ["key", "place"])
    actual_df = with_running_aggregates(
        partitioned_df, ["key"], ["place"], slice_id, aggregates, include_current
    )
    ordered_window = Window.partitionBy("key").orderBy("place")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    expected_columns = {
        name: agg_fn(column).over(running_window)
        for name, (agg_fn, column) in aggregates.items()
    }
    assert_same_rows(actual_df, partitioned_df.withColumns(expected_columns))


def test_range_partitioning_splits_hot_key_evenly(rows):
    partitioned_df, slice_id = split_into_ranges(rows, ["key", "place"])
    assert (
        partitioned_df.groupBy(slice_id).count().agg(F.max("count")).first()[0]
        < 600 / 4
    )


def test_row_numbers_match_native_window(rows):
    order_by = ["value", "place"]
    actual_df = with_row_numbers(rows, order_by, {"overall": [], "within": ["key"]})
    expected_columns = {
        "overall": row_number().over(Window.orderBy(*order_by)),
        "within": row_number().over(Window.partitionBy("key").orderBy(*order_by)),
    }
    assert_same_rows(actual_df, rows.withColumns(expected_columns))


def test_skew_aware_join_splits_hot_key_in_aggregate_self_join(spark, capsys):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    ids_df = session.range(0, 50_000, numPartitions=4)
    skewed_df = ids_df.selectExpr("id", "IF(id % 9 = 0, id, 0) AS key")
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 50_000
        joined_df.explain()
        return "skew=true" in capsys.readouterr().out

    assert not uses_skew_join(skewed_df.join(counts_df, "key"))
    assert uses_skew_join(joins.skew_aware_join(skewed_df, counts_df, ["key"]))
