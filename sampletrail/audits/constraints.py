"""Data tests that run after every build."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from sampletrail.functions.aggregates import summarize
from sampletrail.models.staging import stage_staff_ids
from sampletrail.operators.checks import null_rows, repeated_keys
from sampletrail.operators.unions import union_all
from sampletrail.plans.graph import Models, open_models

# (model, test, columns) for each constraint. Violations have error severity.
CONSTRAINTS = (
    ("stage_shipments", "not_null", ("koc_kol",)),
    ("product_name_map", "not_null", ("video_id",)),
    ("creator_name_map", "not_null", ("creator_id",)),
    ("creator_name_map", "not_null", ("creator_name_key",)),
    ("creator_name_map", "unique", ("creator_id", "creator_name_key")),
    ("creator_name_resolve", "not_null", ("creator_id",)),
    ("creator_name_resolve", "not_null", ("creator_name_key",)),
    ("creator_name_resolve", "unique", ("creator_name_key",)),
    ("dim_creator", "not_null", ("creator_id",)),
    ("dim_creator", "unique", ("creator_id",)),
    ("dim_pic", "not_null", ("user_id",)),
    ("dim_pic", "unique", ("user_id",)),
    ("mart_new_video", "not_null", ("video_id",)),
    ("mart_new_video", "unique", ("video_id",)),
)

# Maps each tested model to a function that returns its DataFrame.
TESTED: dict[str, Callable[[Models], DataFrame]] = {
    "stage_shipments": lambda models: models.shipments,
    "product_name_map": lambda models: models.raw("product_name_map"),
    "creator_name_map": lambda models: models.pinned("name_map"),
    "creator_name_resolve": lambda models: models.resolved_names,
    "dim_creator": lambda models: models.creators,
    "dim_pic": lambda models: models.staff,
    "mart_new_video": lambda models: models.pinned("video_mart", "video_id"),
}

_VIOLATIONS = {"not_null": null_rows, "unique": repeated_keys}


def unmapped_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for staff aliases with no mapped user id; their shipments are left unattributed."""
    return _find_unmapped_staff(open_models(spark, data_dir))


def staff_id_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for shipments whose user id differs from the id mapped to their staff alias.

    The id on the row identifies the user who entered it, so most mismatches are rows entered for a colleague.
    """
    return _find_staff_id_mismatches(open_models(spark, data_dir))


def model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all constraint tests and both staff checks, returning the failure count and status of each."""
    return run_model_tests(open_models(spark, data_dir))


def run_model_tests(
    models: Models, names: Collection[str] = tuple(TESTED)
) -> DataFrame:
    """Return the failure count and status of each test for one or more of the ``TESTED`` models."""
    model_dfs = {
        name: get_df(models) for name, get_df in TESTED.items() if name in names
    }
    checks = [
        (
            model,
            ",".join(columns),
            test,
            "error",
            _VIOLATIONS[test](model_dfs[model], *columns),
        )
        for model, test, columns in CONSTRAINTS
        if model in model_dfs
    ]
    if "stage_shipments" in model_dfs:
        checks += [
            (
                "stage_shipments",
                "pic",
                "unmapped_staff",
                "warn",
                _find_unmapped_staff(models),
            ),
            (
                "stage_shipments",
                "user_id_nguon",
                "staff_id_disagreement",
                "warn",
                _find_staff_id_mismatches(models),
            ),
        ]
    return union_all(
        violations.selectExpr(
            f"'{model}' AS model",
            f"'{column}' AS column_name",
            f"'{test}' AS test_name",
            f"'{severity}' AS severity",
            "count(*) AS failures",
            f"if(count(*) = 0, 'pass', '{severity}') AS status",
        )
        for model, column, test, severity, violations in checks
    )


def _find_unmapped_staff(models: Models) -> DataFrame:
    return summarize(
        models.shipments.filter("pic_user_id IS NULL"),
        ["pic"],
        so_dong="count(*)",
        severity="'warn'",
    )


def _find_staff_id_mismatches(models: Models) -> DataFrame:
    mismatches = (
        models.shipments.filter("user_id_nguon IS NOT NULL")
        .join(stage_staff_ids(models.raw("pic_user_map")), "pic")
        .filter("user_id_nguon IS DISTINCT FROM mapped_id")
        .withColumnRenamed("mapped_text", "user_id_theo_ten")
    )
    group_keys = ["pic", "user_id_nguon", "user_id_theo_ten"]
    return summarize(mismatches, group_keys, so_dong="count(*)", severity="'warn'")
