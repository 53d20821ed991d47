"""Enrich shipments with their creator, product and validity interval."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sampletrail.functions.text import empty_as_null, contains_any, name_key
from sampletrail.models.options import Options
from sampletrail.operators.classify import KeywordRule, classify
from sampletrail.operators.intervals import add_end_dates
from sampletrail.operators.joins import join_lookup
from sampletrail.schemas import PII_COLUMNS

# A sample is valid until the same creator receives the same product again. Partitioning by creator id keeps a
# handle change from producing overlapping intervals; the handle is the fallback when the id is unknown.
CHAIN_KEY = ("coalesce(creator_id, koc_kol)", "prod_contain")


def enrich_shipments(
    shipments: DataFrame,
    resolved_names: DataFrame,
    staff_names: DataFrame,
    rules: Sequence[KeywordRule],
    options: Options = Options(),
) -> DataFrame:
    """Drop PII columns from staged shipments and add the creator id, product and staff display name."""
    non_pii_cols = [name for name in shipments.columns if name not in PII_COLUMNS]
    keyed_df = (
        classify(shipments, "ten_san_pham", rules, "prod_contain")
        .join(staff_names.selectExpr("raw_name AS pic", "doi_ten"), "pic", "left")
        .selectExpr("*", f"{name_key('koc_kol')} AS creator_name_key")
    )
    return join_lookup(keyed_df, resolved_names, ["creator_name_key"]).selectExpr(
        *non_pii_cols,
        "creator_id",
        "prod_contain",
        f"coalesce({empty_as_null('doi_ten')}, pic) AS pic_rename",
        f"if({contains_any('sheet', options.product_level_sheet)}, prod_contain, ten_san_pham) AS product_detail",
    )


def build_validity_intervals(
    enriched_df: DataFrame, keys: Sequence[str] = CHAIN_KEY, hot: bool = True
) -> DataFrame:
    """Recompute ``ngay_ket_thuc``, the last valid date. Pass ``hot=False`` to save a shuffle if no key is skewed.

    Among same-day shipments, the one with the largest quantity stays valid. The remaining columns act as
    tiebreakers, so the result is deterministic regardless of row order.
    """
    df = enriched_df.drop("ngay_ket_thuc")
    tiebreakers = ["sl", *sorted(set(df.columns) - {"ngay_duyet_mau", "sl"})]
    return add_end_dates(df, keys, "ngay_duyet_mau", tiebreakers, "ngay_ket_thuc", hot)
