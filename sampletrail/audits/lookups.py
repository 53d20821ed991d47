"""Reports for maintaining the keyword rules and the staff and product lookup tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize, total, sum_measures
from sampletrail.models.staging import stage_staff_ids
from sampletrail.operators.classify import explode_matching_rules
from sampletrail.operators.materialize import materialize
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.graph import open_models
from sampletrail.schemas import SHIPMENTS_TABLE, SNAPSHOTS_TABLE
from sampletrail.sources.sheets import write_csv

log = logging.getLogger(__name__)

# Maps each lookup table to (lookup key, fact table, fact join key).
_JOINS = {
    "product_name_map": ("video_id", SNAPSHOTS_TABLE, "video_id"),
    "pic_team": ("raw_name", SHIPMENTS_TABLE, "pic"),
    "pic_user_map": ("pic_trong_send_sample", SHIPMENTS_TABLE, "pic"),
}


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lookup keys, whether their rows conflict, and the extra rows they cause through join fan-out."""
    models = open_models(spark, data_dir)

    def find_duplicate_keys(
        lookup_table: str, lookup_key: str, fact_table: str, fact_key: str
    ) -> DataFrame:
        lookup = (
            models.raw(lookup_table)
            .withColumnRenamed(lookup_key, "lookup_key")
            .dropna(subset=["lookup_key"])
        )
        distinct_rows = summarize(lookup, lookup.columns, copies="count(*)")
        key_counts = summarize(
            distinct_rows,
            ["lookup_key"],
            lookup_rows="sum(copies)",
            conflicting="count(*) > 1",
        )
        facts = models.raw(fact_table).selectExpr(f"{fact_key} AS lookup_key")
        fact_counts = summarize(facts, ["lookup_key"], fact_rows="count(*)")
        return key_counts.filter("lookup_rows > 1").join(
            fact_counts, "lookup_key", "left"
        )

    duplicates = union_with_label(
        {
            name: find_duplicate_keys(name, *join_spec)
            for name, join_spec in _JOINS.items()
        },
        "table_name",
    )
    return duplicates.fillna(0, ["fact_rows"]).selectExpr(
        "*", "fact_rows * (lookup_rows - 1) AS extra_rows"
    )


def unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing titles and sample items that map to no product, with the affected revenue or cost."""
    tagged_snapshots, intervals = open_models(spark, data_dir).together(
        "tagged_snapshots", "intervals"
    )

    def summarize_unclassified(
        df: DataFrame, title_col: str, amount_col: str, date_col: str
    ) -> DataFrame:
        unclassified = df.filter("prod_contain IS NULL").withColumnRenamed(
            title_col, "title"
        )
        return summarize(
            unclassified,
            ["title"],
            row_count="count(*)",
            amount=total(amount_col),
            last_seen=f"max({date_col})",
        )

    unclassified_by_origin = {
        "snapshot": summarize_unclassified(
            tagged_snapshots, "product_name", "video_revenue", "date_file_excel"
        ),
        "shipment": summarize_unclassified(
            intervals, "ten_san_pham", "cost", "ngay_duyet_mau"
        ),
    }
    return union_with_label(unclassified_by_origin, "origin")


def product_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots and shipments each keyword rule matches and classifies, to find unused and shadowed rules."""
    models = open_models(spark, data_dir)
    texts = models.snapshots.selectExpr(
        "product_name AS text", "1 AS snapshots", "0 AS shipments"
    ).union(models.shipments.selectExpr("ten_san_pham", "0", "1"))
    rule_matches = explode_matching_rules(
        summarize(texts, ["text"], **sum_measures("snapshots", "shipments")),
        "text",
        models.rules,
    )
    count_exprs = sum_measures(
        snapshots_fit="snapshots",
        snapshots_won="if(wins, snapshots, 0)",
        shipments_fit="shipments",
        shipments_won="if(wins, shipments, 0)",
    )
    rules = (
        models.raw("product_rules")
        .selectExpr("bigint(rule_no) AS rule_no", "prod_contain")
        .fillna("")
    )
    return rules.join(
        summarize(rule_matches, ["rule_no"], **count_exprs), "rule_no", "left"
    ).fillna(0, list(count_exprs))


def staff_alias_worksheet(
    spark: SparkSession, data_dir: str, sheet_path: str | None = None
) -> DataFrame:
    """List each staff alias in the shipment log with its usage and current mappings, for manual user id entry.

    The rows are also written as CSV to ``sheet_path``, by default a new directory under the warehouse's outputs.
    """
    models = open_models(spark, data_dir)
    alias_user_stats = summarize(
        models.shipments,
        ["pic", "user_id_nguon"],
        entered="count(*)",
        earliest="min(ngay_duyet_mau)",
        latest="max(ngay_duyet_mau)",
    )
    alias_stats = summarize(
        alias_user_stats,
        ["pic"],
        so_dong="sum(entered)",
        lan_dau="min(earliest)",
        lan_cuoi="max(latest)",
        usual="min(struct(-entered, user_id_nguon)) FILTER (WHERE user_id_nguon IS NOT NULL)",
    )
    aliases = models.raw("pic_team").withColumnRenamed("raw_name", "pic")
    labels = summarize(
        aliases, ["pic"], doi_ten_hien_tai="max(doi_ten)", team_hien_tai="max(team)"
    )
    user_ids = summarize(
        stage_staff_ids(models.raw("pic_user_map")), ["pic"], user_id="max(mapped_id)"
    )
    enriched = alias_stats.join(labels, "pic", "left").join(user_ids, "pic", "left")
    worksheet = materialize(
        enriched.selectExpr("* EXCEPT (usual)", "usual.user_id_nguon AS usual_user_id")
    )

    sheet_path = sheet_path or models.output_folder("staff-worksheet")
    write_csv(worksheet, sheet_path)
    log.info("wrote the staff worksheet to %s", sheet_path)
    return worksheet
