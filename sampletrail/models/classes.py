"""Creator classes, which staff assign when they ship a sample."""

from pyspark.sql import DataFrame

from sampletrail.functions.text import contains_any

# Keywords that identify a value as a free-text remark (gift, trial, in-house) rather than a class.
REMARK_KEYWORDS = ("quà", "nghiệm", "house")
# Classes that are always available in reports, even if no shipment uses them.
STANDING_CLASSES = ("T", "L2.1", "L2.2")
# Classes in descending priority order, and the fallback priority for unlisted classes.
CLASSES_BY_PRIORITY = ("S+", "T", "S", "M", "L2", "L1", "L0", "L1.2", "L1.1")
UNRANKED_PRIORITY = 999
# Levels whose sub-classes are grouped together in reports.
CLASS_LEVELS = ("L0", "L1", "L2")


def reportable_class(creator_class: str) -> str:
    """Return a SQL expression for a shipment's class if it is in ``get_valid_classes``, otherwise null.

    The valid classes are derived from the shipments with this same predicate, so no join is needed.
    """
    is_class = (
        f"{creator_class} <> '' AND NOT {contains_any(creator_class, *REMARK_KEYWORDS)}"
    )
    return f"CASE WHEN {is_class} THEN {creator_class} END"


def class_priority(creator_class: str) -> str:
    """Return a SQL expression for the priority of a class, where 1 is the highest."""
    branches = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(CLASSES_BY_PRIORITY, 1)
    )
    return f"CASE {creator_class} {branches} ELSE {UNRANKED_PRIORITY} END"


def class_group(creator_class: str) -> str:
    """Return a SQL expression that maps a class to its level, falling back to the class itself."""
    branches = " ".join(
        f"WHEN contains({creator_class}, '{level}') OR contains({creator_class}, '{level.lower()}') THEN '{level}'"
        for level in CLASS_LEVELS
    )
    return f"CASE {branches} ELSE {creator_class} END"


def get_valid_classes(shipments: DataFrame) -> DataFrame:
    """Return the distinct creator classes that may appear in reports."""
    observed_df = shipments.selectExpr(
        f"{reportable_class('phan_loai_creator')} AS phan_loai_creator"
    )
    static_df = shipments.sparkSession.sql(
        "VALUES " + ", ".join(f"('{name}')" for name in STANDING_CLASSES)
    )
    return observed_df.union(static_df).dropna().distinct()
