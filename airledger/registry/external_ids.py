"""Enforce external id uniqueness as devices claim, swap and release ids in a change log.

A request that sets an external id is a *claim*. It is rejected if another device owns the id at
that point, which in turn depends on which earlier claims were rejected. A delete is modelled as a
claim on a null id: it always succeeds and releases the device's current id.

Only devices that claim the same id can affect each other. They form conflict groups (connected
components), which are resolved in parallel with one ordered scan each. Finding the groups takes a
logarithmic number of passes, regardless of how far rejections cascade.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from airledger.operators.graph import connected_components
from airledger.operators.joins import skew_aware_join
from airledger.registry import changes
from airledger.registry.changes import (
    AFTER_ALL,
    APPLIED,
    BEFORE_ALL,
    CREATE,
    DELETE,
    UPDATE,
)
from airledger.session import Materializer, materialize, scratch


def enforce_unique_external_ids(
    validated: DataFrame, devices: DataFrame, ids_get_freed: bool = True
) -> DataFrame:
    """Reject otherwise valid requests that would give two existing devices the same external id.

    If a create is rejected, the device never exists, so its updates and deletes get ``NOT_FOUND``.
    """
    claims = _build_claims(validated, devices)
    rejected = (
        _find_rejected_claims(claims)
        if ids_get_freed
        else _find_duplicate_claims(claims)
    )
    outcome = f"""CASE
        WHEN operation IN ('{UPDATE}', '{DELETE}') AND unborn THEN '{changes.NOT_FOUND}'
        WHEN outcome = '{APPLIED}' AND refused THEN '{changes.DUPLICATE_EXTERNAL_ID}'
        ELSE outcome END"""
    return (
        validated.join(rejected.select("change_id", "refused"), "change_id", "left")
        .join(_find_rejected_creates(rejected), "device_id", "left")
        .withColumn("outcome", expr(outcome))
        .select(*validated.columns)
    )


def _build_claims(validated: DataFrame, devices: DataFrame) -> DataFrame:
    """Build claims from otherwise valid requests, plus an initial claim per registered device."""
    requested = (
        changes.filter_applied(validated, CREATE, UPDATE, DELETE)
        .filter(changes.sets_field("external_id") | changes.is_operation(DELETE))
        .selectExpr(
            "device_id",
            "change_id",
            f"IF(operation = '{DELETE}', NULL, external_id) AS external_id",
            f"operation = '{CREATE}' AS creates",
        )
    )
    return requested.union(
        devices.selectExpr("device_id", BEFORE_ALL, "external_id", "false")
    )


def _find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Reject all but the first claim on each external id. Assumes ids are never released."""
    first_claims = claims.groupBy("external_id").agg(
        expr("min(change_id) AS change_id")
    )
    duplicates = claims.join(first_claims, ["external_id", "change_id"], "left_anti")
    return duplicates.withColumn("refused", lit(True))


def _find_rejected_claims(claims: DataFrame) -> DataFrame:
    with scratch(claims.sparkSession) as materializer:
        claims = materializer(_mark_early_rejections(claims))
        unresolved = claims.filter("NOT refused").join(
            _find_rejected_creates(claims), "device_id", "anti"
        )
        conflicts = skew_aware_join(
            unresolved, _find_conflict_groups(unresolved, materializer), ["device_id"]
        )
        return materialize(
            claims.union(_resolve_claims_in_order(conflicts, claims.schema)).filter(
                "refused"
            )
        )


def _mark_early_rejections(claims: DataFrame) -> DataFrame:
    """Flag claims as ``refused`` if they precede any attempt by the id's owner to release it.

    This prevents many failing claims on one registered id from forming a single large group.
    """
    first_requests = (
        claims.filter(f"change_id > {BEFORE_ALL}").groupBy("device_id").min("change_id")
    )
    owners = (
        claims.filter(f"change_id = {BEFORE_ALL}")
        .join(first_requests.toDF("device_id", "until"), "device_id", "left")
        .selectExpr("external_id", f"nvl(until, {AFTER_ALL}) AS until")
    )
    is_rejected = expr(
        f"(change_id > {BEFORE_ALL} AND change_id < until) IS TRUE AS refused"
    )
    return skew_aware_join(claims, owners, ["external_id"], "left").select(
        *claims.columns, is_rejected
    )


def _find_conflict_groups(claims: DataFrame, materializer: Materializer) -> DataFrame:
    """Return the connected ``component`` of each device that claims the same id as another."""
    claimants = claims.selectExpr("external_id", "device_id AS one")
    representatives = claimants.groupBy("external_id").agg(F.min("one").alias("other"))
    groups = connected_components(
        skew_aware_join(claimants, representatives, ["external_id"]), materializer
    )
    return groups.withColumnRenamed("node", "device_id")


def _resolve_claims_in_order(claims: DataFrame, schema: StructType) -> DataFrame:
    """Resolve each group's claims sequentially, keeping ownership state for one group at a time."""
    input_columns = ["component", "device_id", "external_id", "creates"]
    passthrough_columns = schema.names[:-1]

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group = None
        owner_by_id = {}
        id_by_device = {}
        rejected_creates = set()
        for batch in batches:
            rejection_flags = []
            for group, device, external_id, is_create in zip(
                *batch.select(input_columns).to_pydict().values()
            ):
                if group != current_group:
                    current_group = group
                    owner_by_id = {}
                    id_by_device = {}
                    rejected_creates = set()
                is_rejected = (
                    external_id is not None
                    and owner_by_id.get(external_id, device) != device
                )
                if is_rejected and is_create:
                    rejected_creates.add(device)
                elif not is_rejected and device not in rejected_creates:
                    owner_by_id.pop(id_by_device.get(device), None)
                    owner_by_id[external_id], id_by_device[device] = device, external_id
                rejection_flags.append(is_rejected)
            yield batch.select(passthrough_columns).append_column(
                "refused", pa.array(rejection_flags, pa.bool_())
            )

    sorted_claims = claims.repartition("component").sortWithinPartitions(
        "component", "change_id"
    )
    return sorted_claims.mapInArrow(resolve_partition, schema)


def _find_rejected_creates(claims: DataFrame) -> DataFrame:
    return claims.filter("creates AND refused").selectExpr(
        "device_id", "true AS unborn"
    )
