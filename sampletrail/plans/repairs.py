"""Backfill late shipment log edits into the stored marts, across all history, without a full refresh.

Each step reconciles its table with the upstream one and rewrites what differs. No change tracking is needed,
so it does not matter when the log was loaded, and an interrupted repair can safely be rerun.
"""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from sampletrail.functions.aggregates import summarize, sum_measures
from sampletrail.functions.digests import DIGEST_COLUMNS, with_digest
from sampletrail.functions.periods import month_label
from sampletrail.models import marts
from sampletrail.models.attribution import POSTING_KEY
from sampletrail.operators import incremental
from sampletrail.operators.as_of import AsOfIndex
from sampletrail.operators.compare import count_copies_by_digest, differing_groups
from sampletrail.operators.materialize import broadcast_if_small, materialize
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.catalog import refresh_views
from sampletrail.plans.graph import StoredModels
from sampletrail.plans.loads import load_whole
from sampletrail.plans.runs import RunLog
from sampletrail.plans.warehouse import Warehouse
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOT_DATE_COLUMN
from sampletrail.sources.systems import Source
from sampletrail.sources.table import Table, TableVersion

# Hash of the posting key. Collisions are harmless: they only cause up-to-date rows to be re-attributed.
_AIRING_HASH_EXPR = f"xxhash64({', '.join(POSTING_KEY)}) AS _airing"


def repair_attribution(warehouse: Warehouse, source: Source) -> DataFrame:
    """Reload the shipment log and repair the four marts. Snapshots, the name map and lookups are unchanged.

    Returns counts per table and month: rows before and after, rows removed and added, and rows that now
    have a staff member or a campaign, respectively.
    """
    old_versions = {name: warehouse.table(name).require() for name in _REPAIRS}
    run = RunLog(warehouse, "repair")
    with run.step("load_raw") as entry:
        entry["loads"] = [asdict(load_whole(warehouse, source, SHIPMENTS_TABLE))]

    models = StoredModels(warehouse, warehouse.options())
    changes = {}
    for name, (repair, month_expr) in _REPAIRS.items():
        with run.step(name) as entry:
            table = warehouse.table(name)
            repair(table, models)
            refresh_views(warehouse, name)
            entry["version"] = table.current().number
        changes[name] = _count_monthly_changes(table, old_versions[name], month_expr)
    return union_with_label(changes, "table_name")


def _repair_wide_mart(table: Table, models: StoredModels) -> None:
    """Rewrite only partitions with stale attribution, rejoining just the stale keys' rows to the timeline."""
    version = table.current()
    stale_df = materialize(_find_stale_airings(table.read(), models.timeline))
    if partitions := incremental.find_affected_partitions(
        table, version.parts, stale_df
    ):
        stale_keys_df = broadcast_if_small(
            materialize(stale_df.select("_airing").distinct())
        )
        stored_df = table.scan(partitions, version.schema).selectExpr(
            "*", _AIRING_HASH_EXPR
        )
        tagged_df = stored_df.join(stale_keys_df, "_airing", "left_semi").drop(
            *marts.ATTRIBUTION_COLUMNS
        )
        repaired_df = stored_df.join(stale_keys_df, "_airing", "left_anti").unionByName(
            marts.wide_mart(tagged_df, models.timeline)
        )
        incremental.replace_parts(table, partitions, repaired_df.drop("_airing"))


def _find_stale_airings(stored_df: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Return hashes of posting keys with stale attribution, with a snapshot date from each affected file."""
    input_columns = [
        name for name in marts.ATTRIBUTION_INPUT if name != SNAPSHOT_DATE_COLUMN
    ]
    attribution_columns = [
        name for name in marts.ATTRIBUTION_COLUMNS if name != "range_date"
    ]
    variants_df = summarize(
        with_digest(stored_df, attribution_columns).selectExpr(
            "*", "xxhash64(input_file_name()) AS _file"
        ),
        ["_file", *input_columns, *DIGEST_COLUMNS],
        **{SNAPSHOT_DATE_COLUMN: f"min({SNAPSHOT_DATE_COLUMN})"},
        _misaged=f"any(range_date IS DISTINCT FROM {marts.age_bucket()})",
    ).withColumnsRenamed({column: f"_stored{column}" for column in DIGEST_COLUMNS})
    stale_predicate = " OR ".join(
        ["_misaged", *(f"{column} <> _stored{column}" for column in DIGEST_COLUMNS)]
    )
    return (
        with_digest(marts.wide_mart(variants_df, timeline), attribution_columns)
        .filter(stale_predicate)
        .selectExpr(_AIRING_HASH_EXPR, SNAPSHOT_DATE_COLUMN)
    )


def _repair_aggregate_mart(table: Table, models: StoredModels) -> None:
    """Compare the stored aggregates with those recomputed from the wide mart and rewrite months that differ."""
    expected_df = marts.aggregate_mart(models.wide_mart, models.buckets)
    stale_months_df = materialize(
        differing_groups(expected_df, table.read(), ["thang"])
    )
    if month_labels := [label or "" for (label,) in stale_months_df.collect()]:
        partitions = incremental.find_affected_partitions(
            table, table.current().parts, stale_months_df
        )
        incremental.replace_parts(
            table,
            partitions,
            expected_df.filter(coalesce("thang", lit("")).isin(month_labels)),
        )


def _repair_video_mart(table: Table, models: StoredModels) -> None:
    incremental.replace_if_changed(table, marts.video_mart(models.wide_mart))


def _repair_shipment_mart(table: Table, models: StoredModels) -> None:
    incremental.replace_if_changed(
        table, marts.shipment_mart(models.video_mart, models.intervals, models.timeline)
    )


# Table name -> (repair function, SQL expression for a row's month), in dependency order.
_REPAIRS: dict[str, tuple[Callable[[Table, StoredModels], None], str]] = {
    "mart_data": (_repair_wide_mart, month_label(SNAPSHOT_DATE_COLUMN)),
    "mart_data_agg": (_repair_aggregate_mart, "thang"),
    "mart_new_video": (_repair_video_mart, month_label("time")),
    "mart_send_sample": (_repair_shipment_mart, month_label("ngay_duyet_mau")),
}


def _count_monthly_changes(
    table: Table, old_version: TableVersion, month_expr: str
) -> DataFrame:
    """Count row changes per month between ``old_version`` and the current version.

    Only rewritten partitions are diffed: first by video or creator, then row by row within the groups that
    differ. All other rows are counted as unchanged.
    """
    new_version = table.current()
    unchanged_partitions = set(old_version.parts) & set(new_version.parts)
    group_expr = f"hash({'video_id' if 'video_id' in new_version.schema.names else 'koc_kol'}) AS _group"
    old_df, new_df = (
        table.scan(
            [
                partition
                for partition in version.parts
                if partition not in unchanged_partitions
            ],
            new_version.schema,
        ).selectExpr("*", group_expr)
        for version in (old_version, new_version)
    )
    changed_groups_df = broadcast_if_small(
        materialize(differing_groups(old_df, new_df, ["_group"]))
    )
    unchanged_df = table.scan(
        list(unchanged_partitions), new_version.schema
    ).unionByName(new_df.join(changed_groups_df, "_group", "anti").drop("_group"))
    old_df, new_df = (
        df.join(changed_groups_df, "_group", "semi") for df in (old_df, new_df)
    )

    report_exprs = {
        "_month": month_expr,
        "_staffed": "pic_user_id IS NOT NULL",
        "_in_campaign": "campaign_id IS NOT NULL",
    }
    unchanged_exprs = [
        *(f"{expr} AS {name}" for name, expr in report_exprs.items()),
        "1L AS left_copies",
        "1L AS right_copies",
    ]
    return summarize(
        count_copies_by_digest(
            old_df, new_df, new_version.schema.names, **report_exprs
        ).unionByName(unchanged_df.selectExpr(*unchanged_exprs)),
        ["_month"],
        **sum_measures(
            rows_before="left_copies",
            rows_after="right_copies",
            rows_removed="greatest(left_copies - right_copies, 0)",
            rows_added="greatest(right_copies - left_copies, 0)",
            with_staff="if(_staffed, right_copies, 0)",
            with_campaign="if(_in_campaign, right_copies, 0)",
        ),
    ).withColumnRenamed("_month", "thang")
