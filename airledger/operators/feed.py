"""Change feed generation and routing of feed events to subscribers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, sequence, when

from airledger.functions.times import HOUR, MINUTE, SECOND, period_number, period_start
from airledger.operators.joins import salted_join, salt_bucket_count, skew_aware_join
from airledger.operators.keyed import last_per_key
from airledger.operators.latest import RECENCY_ORDER
from airledger.operators.ordering import with_running_aggregates

POLL_SECONDS = SECOND

# Time bucket size for the range join, so a subscription is not joined to all of a device's events.
_ROUTING_PERIOD_SECONDS = 5 * MINUTE


def get_poll_candidates(
    readings: DataFrame,
    poll_seconds: int = POLL_SECONDS,
    order_by: Sequence[str] = RECENCY_ORDER,
) -> DataFrame:
    """Return each device's latest reading per processing-time interval, starting at ``poll_at``."""
    bucketed = readings.withColumn(
        "poll_at", period_start("processed_at", poll_seconds)
    )
    return last_per_key(bucketed, ["device_id", "poll_at"], order_by)


def change_feed(
    candidates: DataFrame, high_water_marks: DataFrame | None = None
) -> DataFrame:
    """Return poll candidates newer than the Unix epoch and all prior candidates of their device.

    ``high_water_marks`` holds each device's maximum ``ts`` from earlier polls.
    The candidates are scanned twice, so cache them if they are expensive to compute.
    """
    if high_water_marks is not None:
        # These rows have a null poll_at, so they sort before all candidates.
        seed_rows = high_water_marks.select("device_id", "ts")
        candidates = candidates.unionByName(seed_rows, allowMissingColumns=True)
    with_previous_max = with_running_aggregates(
        candidates,
        key=["device_id"],
        order=["poll_at"],
        slice_no=period_number("poll_at", HOUR),
        totals={"_newest": (F.max, col("ts"))},
        include_current=False,
    )
    is_newer = "poll_at IS NOT NULL AND ts > greatest(_newest, timestamp_seconds(0))"
    return with_previous_max.filter(is_newer).drop("_newest")


def route_to_subscribers(feed_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Fan out each feed event to the clients subscribed to its device at processing time.

    Subscriptions are clipped to the time range of their device's events, then joined to the events
    on device and period. The events are scanned twice.
    """
    join_keys = ["device_id", "period"]
    to_period = partial(period_number, seconds=_ROUTING_PERIOD_SECONDS)
    bucketed = feed_events.withColumn("period", to_period("processed_at"))
    active_ranges = bucketed.groupBy("device_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )
    start_period = greatest("first_period", to_period("since"))
    end_period = least("last_period", to_period("until"))
    intervals = skew_aware_join(
        _trim_overlapping_subscriptions(subscriptions), active_ranges, ["device_id"]
    )
    periods = when(start_period <= end_period, sequence(start_period, end_period))
    recipients = intervals.withColumn("period", explode(periods))
    salt_counts = recipients.groupBy(*join_keys).agg(salt_bucket_count())
    deliveries = salted_join(
        skew_aware_join(recipients, salt_counts, join_keys),
        bucketed.join(salt_counts, join_keys),
        join_keys,
        deal_by=["client_id", "since"],
    )
    valid_deliveries = deliveries.filter(
        "since <= processed_at AND processed_at < until"
    )
    return valid_deliveries.select("client_id", *feed_events.columns)


def with_origin(feed_events: DataFrame, polled: bool) -> DataFrame:
    """Tag each event with its origin (message or submission), source ID and ``polled`` flag."""
    return feed_events.drop("received_at").selectExpr(
        "*",
        "IF(submission_id IS NULL, 'MESSAGE', 'DIRECT') AS origin",
        "coalesce(submission_id, message_id) AS source_id",
        f"{polled} AS polled",
        "processed_at AS received_at",
    )


def _trim_overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Trim each client's subscriptions to a device so that they no longer overlap.

    Removing the overlap here is far cheaper than deduplicating deliveries afterwards.
    """
    subscription_keys = ["client_id", "device_id"]
    deduplicated = subscriptions.groupBy(*subscription_keys, "subscribed_at").agg(
        expr("max(coalesce(disconnected_at, TIMESTAMP '9999-12-31')) AS until")
    )
    with_previous_end = with_running_aggregates(
        deduplicated,
        key=subscription_keys,
        order=["subscribed_at"],
        slice_no=period_number("subscribed_at", HOUR),
        totals={"covered_until": (F.max, col("until"))},
        include_current=False,
    )
    trimmed = with_previous_end.selectExpr(
        *subscription_keys, "greatest(subscribed_at, covered_until) AS since", "until"
    )
    return trimmed.filter("since < until")
