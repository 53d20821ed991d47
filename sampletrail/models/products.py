"""Tag videos with their product and whether they were made by an agency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sampletrail.functions.text import empty_as_null, contains_any
from sampletrail.operators.classify import KeywordRule, classify
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import broadcast_if_small, materialize

# Report labels for agency-made videos and for all other videos.
AGENCY_VIDEO = "Video AI"
REGULAR_VIDEO = "Video thường"


def product_rules(rule_table: DataFrame) -> list[KeywordRule]:
    """Collect the keyword rules in precedence order. They are handwritten, so they do not grow with the data."""
    rules_df = rule_table.selectExpr(
        "bigint(rule_no)",
        "lower(coalesce(term, ''))",
        "lower(and_term)",
        "coalesce(prod_contain, '')",
    )
    return sorted(
        (KeywordRule(*row) for row in rules_df.collect()), key=lambda rule: rule.number
    )


def video_notes(product_map: DataFrame, agency_list: DataFrame) -> DataFrame:
    """Combine the manual video annotations into one lookup table so that snapshots need only one join.

    Duplicates in the product map are preserved; the agency list is deduplicated.
    """
    mapped_df = product_map.filter("video_id <> ''").selectExpr(
        "video_id",
        f"{empty_as_null('product_contain')} AS noted_product",
        f"if({contains_any('product_contain_combo', 'combo')}, product_contain_combo, NULL) AS noted_bundle",
    )
    agency_df = (
        agency_list.filter("video_id <> ''")
        .selectExpr("video_id", "true AS by_agency")
        .distinct()
    )
    unmapped_df = agency_df.join(
        mapped_df.select("video_id").distinct(), "video_id", "left_anti"
    )
    lookup_df = join_lookup(mapped_df, agency_df, ["video_id"]).unionByName(
        unmapped_df, allowMissingColumns=True
    )
    return broadcast_if_small(materialize(lookup_df))


def tag_products(
    snapshots: DataFrame, rules: Sequence[KeywordRule], annotations: DataFrame
) -> DataFrame:
    """Add product, bundle and video type. Titles are matched to rules only if no product was assigned manually."""
    joined_df = snapshots.join(annotations, "video_id", "left")
    return classify(
        joined_df,
        "if(noted_product IS NULL, product_name, NULL)",
        rules,
        "ruled_product",
    ).selectExpr(
        *snapshots.columns,
        "coalesce(noted_product, ruled_product) AS prod_contain",
        "coalesce(noted_bundle, noted_product, ruled_product) AS prod_contain_combo",
        f"if(by_agency, '{AGENCY_VIDEO}', '{REGULAR_VIDEO}') AS loai_video",
    )
