"""Models that are computed on read and never stored in the warehouse.

``data_dir`` is a built warehouse or an export directory.
"""

from pyspark.sql import DataFrame, SparkSession

from sampletrail.models import classes
from sampletrail.models.attribution import get_distinct_postings, attribute_to_samples
from sampletrail.plans.graph import open_models


def stage_performance(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the typed, cleaned video snapshots. If ``strict``, an unparseable date or number is an error."""
    return open_models(spark, data_dir, strict).snapshots


def stage_shipments(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the typed, cleaned shipment log with each shipment's staff ID."""
    return open_models(spark, data_dir, strict).shipments


def valid_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creator classes allowed in reports: all that staff use, excluding remarks such as gifts."""
    return classes.get_valid_classes(open_models(spark, data_dir).shipments)


def creator_name_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the handles that map to exactly one creator and can therefore resolve a shipment's creator ID."""
    return open_models(spark, data_dir).resolved_names


def shipment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment with its creator, product, staff name and validity interval."""
    return open_models(spark, data_dir).intervals


def snapshot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with its product, bundle and agency video indicator."""
    return open_models(spark, data_dir).tagged_snapshots


def shipment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributed sample's staff, placement and campaign per creator, product and post date."""
    tagged_df, timeline = open_models(spark, data_dir).together(
        "tagged_snapshots", "timeline"
    )
    return attribute_to_samples(get_distinct_postings(tagged_df), timeline).drop(
        "duration_date"
    )
