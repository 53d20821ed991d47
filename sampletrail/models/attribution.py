"""Attribute each creator posting to the product sample that was valid on its air date."""

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize
from sampletrail.models.classes import reportable_class
from sampletrail.operators.as_of import AsOfIndex

SAMPLE_KEY = ("creator_id", "prod_contain")
POSTING_KEY = (*SAMPLE_KEY, "time")
VALIDITY_COLUMNS = ("ngay_duyet_mau", "ngay_ket_thuc")

# Maps each column that a posting inherits from a sample to its source column in the shipment.
CREDIT_COLUMN_MAP = {
    "pic": "pic_rename",
    "pic_user_id": "pic_user_id",
    "vi_tri": "vi_tri",
    "mau_gui": "product_detail",
    "nguon_yeu_cau": "nguon_yeu_cau",
    "campaign_id": "campaign_id",
    "koc_booking_content_id": "koc_booking_content_id",
}
ATTRIBUTED_COLUMNS = ("ngay_gui_mau", "shipment_class", *CREDIT_COLUMN_MAP)


def filter_attributable_shipments(intervals_df: DataFrame) -> DataFrame:
    """Return the shipments with a non-null creator, product and approval date."""
    return intervals_df.dropna(subset=[*SAMPLE_KEY, "ngay_duyet_mau"])


def get_distinct_postings(tagged_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of creator, product and air date, excluding those with nulls."""
    return tagged_df.select(*POSTING_KEY).dropna().distinct()


def build_sample_timeline(intervals_df: DataFrame) -> AsOfIndex:
    """Build an as-of index of the valid samples for each creator and product, ordered by approval date.

    A shipment without a positive quantity supersedes the previous one and sets the class, but gets no credit. Each
    timeline starts with a null-dated sentinel row, so earlier and undated videos still get the first sample date.
    """
    attributable_df = filter_attributable_shipments(intervals_df)
    valid_df = attributable_df.filter("ngay_duyet_mau <= ngay_ket_thuc").selectExpr(
        *SAMPLE_KEY,
        *VALIDITY_COLUMNS,
        f"{reportable_class('phan_loai_creator')} AS shipment_class",
        *(
            f"if(sl > 0, {source}, NULL) AS {name}"
            for name, source in CREDIT_COLUMN_MAP.items()
        ),
    )
    sentinels_df = summarize(
        attributable_df,
        SAMPLE_KEY,
        first_sample="min(ngay_duyet_mau) FILTER (WHERE sl > 0)",
    )
    timeline_df = valid_df.unionByName(
        sentinels_df, allowMissingColumns=True
    ).selectExpr(
        *valid_df.columns,
        f"max(first_sample) OVER (PARTITION BY {', '.join(SAMPLE_KEY)}) AS ngay_gui_mau",
    )
    return AsOfIndex(timeline_df, SAMPLE_KEY, "ngay_duyet_mau")


def attribute_to_samples(df: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Add ``ATTRIBUTED_COLUMNS`` and ``duration_date`` (1 if aired on or after the first sample date, else -1)."""
    return timeline.join(df, "time").selectExpr(
        *df.columns,
        "ngay_gui_mau",
        *(
            f"if(time <= ngay_ket_thuc, {name}, NULL) AS {name}"
            for name in ("shipment_class", *CREDIT_COLUMN_MAP)
        ),
        "if(time >= ngay_gui_mau, 1, -1) AS duration_date",
    )


def filter_within_validity(df: DataFrame, timeline: AsOfIndex) -> DataFrame:
    """Return the rows that aired within a sample's validity interval, adding the interval's start and end dates."""
    return timeline.join(df, "time", VALIDITY_COLUMNS).filter("time <= ngay_ket_thuc")
