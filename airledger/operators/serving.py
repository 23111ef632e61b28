"""Serve API requests from stored tables, individually or in bulk."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from airledger.functions.times import MINUTE, parse_date, period_number
from airledger.operators.joins import salted_join, salt_bucket_count, skew_aware_join
from airledger.schemas import AGGREGATE, ALERT, READING, Schema
from airledger.session import materialize

# The page number is part of the join key, so a request with a small limit does not fan out to
# all the rows needed by a larger request for the same key.
PAGE_ROWS = 128


@dataclass(frozen=True)
class ListEndpoint:
    """Specification of an endpoint that lists the latest rows for an ID and day."""

    endpoint: str
    columns: Schema
    id_column: str
    default_limit: int
    time_column: str = "ts"
    tie_breakers: tuple[str, ...] = ()

    @property
    def newest_first(self) -> list[Column | str]:
        """The response sort order: time descending, then the tie-breakers."""
        return [desc(self.time_column), *self.tie_breakers]


READINGS_BY_DEVICE = ListEndpoint("device_readings", READING, "device_id", 100)
READINGS_BY_LOCATION = ListEndpoint(
    "location_readings", READING, "location_id", 100, "ts", ("device_id",)
)
ALERTS_BY_DEVICE = ListEndpoint("device_alerts", ALERT, "device_id", 20)
AGGREGATES_BY_DEVICE = ListEndpoint(
    "device_aggregates", AGGREGATE, "device_id", 30, "window_start", ("location_id",)
)


def list_latest_rows(
    rows: DataFrame,
    spec: ListEndpoint,
    target_id: str,
    day: date,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest rows for one ID and day. Stored tables are pruned to that day's files."""
    matching_rows = rows.filter(
        (col(spec.id_column) == target_id) & (col("utc_day") == day)
    )
    limit = spec.default_limit if limit is None else max(limit, 0)
    return matching_rows.orderBy(*spec.newest_first).limit(limit)


def get_latest_for_device(latest: DataFrame, device_id: str) -> DataFrame:
    """Return the device's row from the latest readings table, if it has one."""
    return latest.filter(col("device_id") == device_id)


def filter_by_endpoint(requests: DataFrame, *endpoints: str) -> DataFrame:
    """Return the requests for the given endpoints."""
    return requests.filter(col("endpoint").isin(*endpoints))


def parse_list_requests(requests: DataFrame, spec: ListEndpoint) -> DataFrame:
    """Parse the endpoint's requests into ID, ``utc_day`` and ``row_limit``; drop limits below 1."""
    return (
        filter_by_endpoint(requests, spec.endpoint)
        .select(
            "request_id",
            col("target_id").alias(spec.id_column),
            parse_date(col("day_text")).alias("utc_day"),
            coalesce("row_limit", lit(spec.default_limit)).alias("row_limit"),
        )
        .filter("row_limit >= 1")
    )


def serve_list_requests(
    requests: DataFrame, rows: DataFrame, spec: ListEndpoint
) -> DataFrame:
    """Return the rows for each request to the endpoint, with ``request_id`` and ``row_no``.

    An unknown target, an unparseable day or a limit below 1 yields no rows. Limits have no upper
    bound. Each ID and day is ranked once, regardless of request count, in one-minute buckets. A
    first pass over keys and timestamps computes each bucket's rank offset and prunes buckets
    beyond the largest limit; a second ranks the rows. Both passes are materialized eagerly.
    """
    join_keys = [spec.id_column, "utc_day"]
    parsed_requests = parse_list_requests(requests, spec)
    request_stats = parsed_requests.groupBy(*join_keys).agg(
        expr("max(row_limit) AS depth"), salt_bucket_count()
    )
    rows_with_minute = rows.withColumn(
        "minute", period_number(spec.time_column, MINUTE)
    )

    offset_window = Window.partitionBy(*join_keys).orderBy(desc("minute"))
    minute_offsets = materialize(
        rows_with_minute.groupBy(*join_keys, "minute")
        .count()
        .join(request_stats, join_keys)
        .withColumn("through", F.sum("count").over(offset_window))
        .withColumn("newer", expr("through - `count`"))
        .filter("newer < depth")
    )
    rank_window = Window.partitionBy(*join_keys, "minute").orderBy(*spec.newest_first)
    ranked_rows = materialize(
        rows_with_minute.join(minute_offsets, [*join_keys, "minute"])
        .withColumn("row_no", col("newer") + row_number().over(rank_window))
        .filter("row_no <= depth")
        .selectExpr(
            *rows.columns, "lanes", "row_no", f"(row_no - 1) DIV {PAGE_ROWS} AS page"
        )
    )

    row_counts = minute_offsets.groupBy(*join_keys, "lanes").agg(
        expr("max(through) AS available")
    )
    pages = expr(
        f"explode(sequence(0, (least(row_limit, available) - 1) DIV {PAGE_ROWS}))"
    )
    request_pages = skew_aware_join(parsed_requests, row_counts, join_keys).withColumn(
        "page", pages
    )
    return (
        salted_join(
            request_pages, ranked_rows, [*join_keys, "page"], deal_by=["request_id"]
        )
        .filter("row_no <= row_limit")
        .selectExpr("request_id", "int(row_no) AS row_no", *rows.columns)
    )


def serve_latest_requests(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join each request to its target's latest reading and add a ``found`` flag."""
    lookup = latest.withColumnRenamed("device_id", "target_id").withColumn(
        "found", lit(True)
    )
    return skew_aware_join(requests, lookup, ["target_id"], "left").fillna(
        {"found": False}
    )
