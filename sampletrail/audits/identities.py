"""Audits of creator handles that are shared, renamed, misspelled or linked to the same recipient."""

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, total
from sampletrail.functions.text import trimmed_or_null
from sampletrail.operators.components import connected_components, link_by_shared_value
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import materialize
from sampletrail.operators.sequences import add_row_number_and_lag
from sampletrail.operators.similar import find_fuzzy_matches
from sampletrail.plans.graph import Models, open_models
from sampletrail.schemas import PII_COLUMNS


def ambiguous_creator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return handles used by multiple creators, with the count and cost of the shipments this leaves unresolved.

    ``creator_ids`` lists each of a handle's creators once, regardless of how many snapshots they have.
    """
    models = open_models(spark, data_dir)
    creators_by_handle = summarize(
        models.name_map,
        ["creator_name_key"],
        creators="count(*)",
        creator_ids="array_join(sort_array(collect_list(creator_id)), ',')",
    )
    shipment_costs = models.shipments.selectExpr(
        "lower(koc_kol) AS creator_name_key", "cost"
    )
    shipment_totals = summarize(
        shipment_costs, ["creator_name_key"], shipments="count(*)", cost=total("cost")
    )
    return (
        creators_by_handle.filter("creators > 1")
        .join(shipment_totals, "creator_name_key", "left")
        .fillna(0, ["shipments", "cost"])
    )


def creator_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered handle history of each renamed creator, with the gap in days between handles."""
    name_map = open_models(spark, data_dir).pinned("name_map").drop("creator_name")
    renamed_creators = summarize(name_map, ["creator_id"], handles="count(*)").filter(
        "handles > 1"
    )
    order_by = [
        "first_seen IS NULL",
        "first_seen",
        "last_seen IS NULL",
        "last_seen",
        "creator_name_key",
    ]
    handles = join_lookup(name_map, renamed_creators, ["creator_id"], "left_semi")
    return add_row_number_and_lag(
        handles, ["creator_id"], order_by, ["creator_name_key", "last_seen"]
    ).selectExpr(
        *name_map.columns,
        "int(place) AS name_no",
        "previous.creator_name_key AS previous_name_key",
        "datediff(first_seen, previous.last_seen) AS gap_days",
    )


def creator_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest resolved handle, within edit distance 2, for each shipment handle not in the name map."""
    models = open_models(spark, data_dir)
    known_handles = (
        models.pinned("name_map").selectExpr("creator_name_key AS name_key").distinct()
    )
    shipment_handles = summarize(
        _get_shipment_contacts(models), ["name_key"], shipments="count(*)"
    )
    unknown_handles = materialize(
        shipment_handles.join(known_handles, "name_key", "left_anti")
    )
    resolved_handles = models.resolved_names.withColumnRenamed(
        "creator_name_key", "suggested_key"
    )

    fuzzy_matches = find_fuzzy_matches(
        unknown_handles.select("name_key"), resolved_handles.select("suggested_key")
    )
    matches_by_distance = summarize(
        fuzzy_matches,
        ["probe", "distance"],
        tied_candidates="count(*)",
        suggested_key="min(candidate)",
    )
    best_matches = summarize(
        matches_by_distance,
        ["probe"],
        ring="min(struct(distance, tied_candidates, suggested_key))",
    )
    suggestions = best_matches.selectExpr("probe AS name_key", "ring.*").join(
        resolved_handles, "suggested_key"
    )
    return unknown_handles.join(suggestions, "name_key", "left").selectExpr(
        "name_key",
        "shipments",
        "distance",
        "coalesce(tied_candidates, 0) AS tied_candidates",
        "suggested_key",
        "creator_id",
    )


def reused_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creators transitively linked by reused handles, so each cluster can be investigated as one case."""
    name_map = open_models(spark, data_dir).pinned(
        "name_map", "creator_id", "creator_name_key"
    )
    edges = materialize(
        link_by_shared_value(name_map, "creator_id", "creator_name_key")
    )

    # Each shared handle produces exactly one self-loop, on its lowest creator id.
    shared_name_counts = summarize(
        edges.filter("a = b").selectExpr("a AS node"), ["node"], names="count(*)"
    )
    members = materialize(
        connected_components(edges).join(shared_name_counts, "node", "left")
    )
    clusters = summarize(
        members,
        ["component"],
        cluster_id="min(node)",
        cluster_size="count(*)",
        shared_names="sum(names)",
    )
    return join_lookup(members, clusters, ["component"]).selectExpr(
        "node AS creator_id", "cluster_id", "cluster_size", "shared_names"
    )


def shared_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster handles by sample recipient, using shared creator ids, phone numbers and tax numbers.

    Phone and tax numbers are only used to build the edges; they are neither returned nor checkpointed.
    """
    models = open_models(spark, data_dir)
    shipments = _get_shipment_contacts(models).withColumnRenamed("name_key", "node")
    handles = summarize(shipments, ["node"], shipments="count(*)")

    stack_args = ", ".join(f"'{name}', {trimmed_or_null(name)}" for name in PII_COLUMNS)
    contacts = shipments.selectExpr(
        "node", f"stack({len(PII_COLUMNS)}, {stack_args}) AS (kind, value)"
    )
    creator_ids = models.resolved_names.selectExpr(
        "creator_name_key AS node", "'id' AS kind", "creator_id AS value"
    )
    identifiers = (
        contacts.dropna()
        .distinct()
        .unionByName(creator_ids.join(handles, "node", "left_semi"))
    )

    components = connected_components(
        link_by_shared_value(identifiers, "node", "kind", "value")
    )
    with_component = handles.join(components, "node", "left")
    members = materialize(
        with_component.selectExpr(
            "node", "shipments", "coalesce(component, node) AS component"
        )
    )
    clusters = summarize(
        members,
        ["component"],
        cluster_id="min(node)",
        cluster_size="count(*)",
        cluster_shipments="sum(shipments)",
    )
    return join_lookup(members, clusters, ["component"]).selectExpr(
        "node AS name_key", "cluster_id", "cluster_size", "cluster_shipments"
    )


def _get_shipment_contacts(models: Models) -> DataFrame:
    return models.shipments.filter("koc_kol <> ''").selectExpr(
        "lower(koc_kol) AS name_key", *PII_COLUMNS
    )
