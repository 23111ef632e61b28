"""Change log processing shared by the station and device registries.

Requests are validated as if they ran sequentially in ``change_id`` order, but using joins and
aggregations. Each request gets an ``outcome``; accepted requests are then applied to the registry.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct, when

from airledger.functions.text import strip
from airledger.operators.joins import skew_aware_join

CREATE = "CREATE"
UPDATE = "UPDATE"
DELETE = "DELETE"

APPLIED = "APPLIED"
UNKNOWN_OPERATION = "UNKNOWN_OPERATION"
NOT_FOUND = "NOT_FOUND"
DUPLICATE_ID = "DUPLICATE_ID"
MISSING_FIELD = "MISSING_FIELD"
BAD_VALUE = "BAD_VALUE"
UNKNOWN_LOCATION = "UNKNOWN_LOCATION"
DUPLICATE_EXTERNAL_ID = "DUPLICATE_EXTERNAL_ID"

# Sentinel change_id values, as SQL literals, that sort before and after every request in the log.
BEFORE_ALL = f"{-(2**63)}L"
AFTER_ALL = f"{2**63 - 1}L"


def is_operation(*operations: str) -> Column:
    """Check whether the request matches any of the given operations."""
    return col("operation").isin(*operations)


def sets_field(field: str) -> Column:
    """Check whether the request sets the field. Creates set all; updates only ``set_fields``."""
    return expr(
        f"operation = '{CREATE}'"
        f" OR operation = '{UPDATE}' AND array_contains(set_fields, '{field}') IS TRUE"
    )


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing whitespace from the given string columns."""
    return df.withColumns({name: strip(name) for name in columns})


def filter_by_operation(requests: DataFrame, operation: str | None) -> DataFrame:
    """Return the requests for the given operation, or all requests if it is None."""
    return requests.filter(is_operation(operation)) if operation else requests


def filter_applied(validated: DataFrame, *operations: str) -> DataFrame:
    """Return the applied requests for the given operations."""
    return validated.filter(f"outcome = '{APPLIED}'").filter(is_operation(*operations))


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected requests, with the rejection reason in ``outcome``."""
    return validated.filter(f"outcome != '{APPLIED}'")


def validate_changes_in_order(
    requests: DataFrame,
    registry: DataFrame,
    id_column: str,
    used_ids: DataFrame | None = None,
) -> DataFrame:
    """Add each request's ``outcome``, given its row-level validation error in ``fault``.

    Only the first create for an id that is neither registered nor among the ``used_ids`` of earlier
    logs can succeed. An entry is therefore created at most once and removed by the first subsequent
    delete. Other requests must fall between the two.
    """
    known_ids = registry.selectExpr(id_column, BEFORE_ALL, "true")
    if used_ids is not None:
        reserved_ids = used_ids.join(registry, id_column, "left_anti")
        known_ids = known_ids.union(
            reserved_ids.selectExpr(id_column, BEFORE_ALL, "false")
        )
    first_creates = (
        requests.filter(is_operation(CREATE))
        .selectExpr(id_column, "change_id", "fault IS NULL AS sound")
        .union(known_ids)
        .groupBy(id_column)
        .agg(expr("min(change_id) AS born"), expr("min_by(sound, change_id) AS sound"))
    )
    first_deletes = (
        skew_aware_join(
            requests.filter(is_operation(DELETE)), first_creates, [id_column]
        )
        .filter("sound AND change_id > born")
        .groupBy(id_column)
        .agg(expr("min(change_id) AS died"))
    )
    outcome = f"""CASE
        WHEN operation NOT IN ('{CREATE}', '{UPDATE}', '{DELETE}') THEN '{UNKNOWN_OPERATION}'
        WHEN operation = '{CREATE}' THEN IF(change_id = born, fault, '{DUPLICATE_ID}')
        WHEN sound AND change_id > born AND change_id <= nvl(died, change_id) THEN fault
        ELSE '{NOT_FOUND}' END"""
    return (
        skew_aware_join(
            requests,
            first_creates.join(first_deletes, id_column, "left"),
            [id_column],
            "left",
        )
        .withColumn("outcome", coalesce(expr(outcome), lit(APPLIED)))
        .drop("fault", "born", "sound", "died")
    )


def apply_validated_changes(
    registry: DataFrame, validated: DataFrame, id_column: str, fields: Iterable[str]
) -> DataFrame:
    """Return the registry with the accepted creates, updates and deletes applied.

    An entry's updates are reduced to the last value of each field before the shuffle.
    """
    fields = list(fields)
    created = filter_applied(validated, CREATE).selectExpr(
        id_column, *fields, "changed_at AS created_at", "changed_at AS updated_at"
    )
    # Wrap values in a struct to distinguish an explicit null from a field that was never set.
    last_values = (
        max_by(struct(name), when(sets_field(name), col("change_id"))).alias(
            f"new_{name}"
        )
        for name in fields
    )
    patches = (
        filter_applied(validated, UPDATE)
        .groupBy(id_column)
        .agg(*last_values, expr("max_by(changed_at, change_id) AS patched_at"))
    )
    return (
        registry.unionByName(created)
        .join(
            filter_applied(validated, DELETE).select(id_column), id_column, "left_anti"
        )
        .join(patches, id_column, "left")
        .selectExpr(
            id_column,
            *(
                f"IF(new_{name} IS NULL, {name}, new_{name}.{name}) AS {name}"
                for name in fields
            ),
            "created_at",
            "coalesce(patched_at, updated_at) AS updated_at",
        )
    )


def get_retired_entries(
    registry: DataFrame, validated: DataFrame, id_column: str, fields: Iterable[str]
) -> DataFrame:
    """Return the final state of each deleted entry, with its deletion time as ``retired_at``."""
    deletes = filter_applied(validated, DELETE).selectExpr(
        id_column, "changed_at AS retired_at"
    )
    non_deletes = validated.filter(~is_operation(DELETE))
    return apply_validated_changes(registry, non_deletes, id_column, fields).join(
        deletes, id_column
    )


def with_update_counts(
    registry: DataFrame, validated: DataFrame, id_column: str
) -> DataFrame:
    """Add the number of applied updates per entry as ``updates_applied``."""
    counts = (
        filter_applied(validated, UPDATE)
        .groupBy(id_column)
        .agg(expr("count(*) AS updates_applied"))
    )
    return registry.join(counts, id_column, "left").fillna({"updates_applied": 0})
