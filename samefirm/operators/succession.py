"""Reconciliation of business ids between successive groupings of their records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit

from samefirm.columns import ID
from samefirm.operators.skew import join_many_to_one
from samefirm.workspace import materialize

BUSINESS_ID = "business_id"
OLD, NEW = "old_business_id", "new_business_id"
KEPT = "kept"


class IdReconciliation(NamedTuple):
    """The id assignment of every record, plus the retired and newly issued ids.

    Attributes:
        records: ``entity_id``, its old and new business ids, and its ``status``.
        retired: Each ``business_id`` no longer in use, with its successor ``heir_business_id``.
        issued: Each ``business_id`` generated for a group that did not inherit one.
    """

    records: DataFrame
    retired: DataFrame
    issued: DataFrame


def reconcile_business_ids(
    crosswalk: DataFrame, groups: DataFrame, run_label: str
) -> IdReconciliation:
    """Assign business ids to the new ``groups``, reusing those in ``crosswalk`` where possible.

    A business's successor (``heir``) is the group with most of its records, with ties going to
    the smaller ``group_id``. If businesses share a successor, it inherits the id of the one that
    contributes the most records, with ties going to the smaller id. Any other group's id is
    ``run_label`` followed by its ``group_id``.

    A record is ``added`` or ``removed`` if it is in only one input, ``kept`` if its business id is
    unchanged, ``merged`` if it is in its old business's successor, and otherwise ``moved``.
    """
    previous = crosswalk.select(ID, col(BUSINESS_ID).alias(OLD))
    members = materialize(
        previous.join(groups.select(ID, "group_id"), ID, "full"), "members"
    )
    overlaps = (
        members.dropna().groupBy(OLD, "group_id").agg(count("*").alias("n_shared"))
    )
    best_overlap = expr("min(struct(-n_shared, group_id AS heir, n_shared)) AS best")
    successors = (
        overlaps.groupBy(OLD)
        .agg(best_overlap)
        .select(OLD, "best.heir", "best.n_shared")
    )
    successors = materialize(successors, "heirs")
    surviving_id = expr(f"min(struct(-n_shared, {OLD})).{OLD} AS inherited")
    inherited_ids = materialize(
        successors.groupBy("heir").agg(surviving_id), "inheritances"
    )

    issued_id = concat(lit(run_label), "group_id")
    with_successors = join_many_to_one(
        members, successors.drop("n_shared"), [OLD], "left"
    )
    ids_by_group = inherited_ids.withColumnRenamed("heir", "group_id")
    status = f"""CASE WHEN {OLD} IS NULL THEN 'added' WHEN {NEW} IS NULL THEN 'removed'
                      WHEN {OLD} = {NEW} THEN '{KEPT}' WHEN group_id = heir THEN 'merged'
                      ELSE 'moved' END AS status"""
    records = (
        join_many_to_one(
            with_successors, ids_by_group, ["group_id"], "left", count_on=members
        )
        .withColumn(NEW, coalesce("inherited", issued_id))
        .selectExpr(ID, OLD, NEW, status)
    )
    retired = (
        previous.select(OLD)
        .distinct()
        .join(join_many_to_one(successors, inherited_ids, ["heir"]), OLD, "left")
        .where(f"NOT inherited <=> {OLD}")
        .selectExpr(f"{OLD} AS {BUSINESS_ID}", "inherited AS heir_business_id")
    )
    new_groups = members.select("group_id").dropna().distinct()
    issued = new_groups.join(ids_by_group, "group_id", "left_anti").select(
        issued_id.alias(BUSINESS_ID)
    )
    return IdReconciliation(records, retired, issued)
