"""Creator identity resolution: map handles to creator ids.

Shipments identify a creator only by handle, and handles change over time. The name map records every handle
observed for each creator id in the snapshots.
"""

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.text import has_text, name_key
from sampletrail.operators.joins import join_lookup

NAME_MAP_KEY = ("creator_id", "creator_name_key")

_SEEN_DATE_AGGREGATES = {"first_seen": "min(first_seen)", "last_seen": "max(last_seen)"}


def name_map(snapshots: DataFrame) -> DataFrame:
    """Return one row per creator and normalized handle, with its max spelling and first and last snapshot dates."""
    name_variants_df = summarize(
        snapshots.filter(f"{has_text('creator_id')} AND {has_text('creator_name')}"),
        ["creator_id", "creator_name"],
        first_seen="min(date_file_excel)",
        last_seen="max(date_file_excel)",
    )
    return fold_names(
        name_variants_df.selectExpr(
            "*", f"{name_key('creator_name')} AS creator_name_key"
        )
    )


def fold_names(sightings: DataFrame) -> DataFrame:
    """Aggregate name map rows to one per creator and handle. The merge is associative and commutative."""
    return summarize(
        sightings,
        NAME_MAP_KEY,
        creator_name="max(creator_name)",
        **_SEEN_DATE_AGGREGATES,
    )


def upsert_names(stored: DataFrame, recent: DataFrame) -> DataFrame:
    """Upsert ``recent`` into ``stored``: keep all keys, extend the date ranges and prefer the recent spelling."""
    union_df = stored.selectExpr("*", "false AS recent").unionByName(
        recent.selectExpr("*", "true AS recent")
    )
    return summarize(
        union_df,
        NAME_MAP_KEY,
        creator_name="max_by(creator_name, recent)",
        **_SEEN_DATE_AGGREGATES,
    )


def resolved_names(name_map_df: DataFrame) -> DataFrame:
    """Return the handles that map to exactly one creator, with that creator's id."""
    counts_df = summarize(
        name_map_df,
        ["creator_name_key"],
        creator_id="min(creator_id)",
        creators="count(*)",
    )
    return counts_df.filter("creators = 1").drop("creators")


def with_resolves_flag(name_map_df: DataFrame) -> DataFrame:
    """Add the ``resolves`` flag to a name map. It is never stored, as a later load can make a handle ambiguous."""
    flags_df = summarize(name_map_df, ["creator_name_key"], resolves="count(*) = 1")
    return join_lookup(name_map_df, flags_df, ["creator_name_key"]).select(
        *name_map_df.columns, "resolves"
    )


def build_creator_dimension(name_map_df: DataFrame) -> DataFrame:
    """Return one row per creator with the latest handle. A null ``last_seen`` is treated as the latest."""
    sort_key = "struct(last_seen IS NULL AS undated, last_seen, creator_name)"
    return summarize(name_map_df, ["creator_id"], latest=f"max({sort_key})").selectExpr(
        "creator_id", "latest.creator_name", "latest.last_seen AS ten_thay_lan_cuoi"
    )
