"""Staging models that cast and clean the all-string raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sampletrail.functions.aggregates import summarize
from sampletrail.functions.parsing import PARSERS, is_unparseable, read_bigint
from sampletrail.functions.text import (
    empty_as_null,
    has_text,
    sql_literal,
    trimmed_or_null,
)
from sampletrail.models.options import Options
from sampletrail.schemas import PII_COLUMNS, SHIPMENT_TYPES, SNAPSHOT_TYPES

# Creator class used when staff did not enter one.
DEFAULT_CLASS = "L1"


class UnparseableValueError(ValueError):
    """Raised in strict mode when a date or number cannot be parsed."""


def find_unparseable_cells(raw_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return ``column_name`` and ``raw_value`` for each populated cell that fails to parse as a date or number."""
    parsed_types = {name: dtype for name, dtype in types.items() if dtype in PARSERS}
    error_exprs = (
        f"if({is_unparseable(name, dtype)}, struct('{name}' AS column_name, {name} AS raw_value), NULL) AS {name}"
        for name, dtype in parsed_types.items()
    )
    # Avoid a filter: Spark's constraint inference takes exponential time on a predicate over this many columns.
    return raw_df.selectExpr(*error_exprs).selectExpr(
        f"inline(array_compact(array({', '.join(parsed_types)})))"
    )


def validate_parseable(raw_df: DataFrame, types: Mapping[str, str]) -> None:
    """Raise ``UnparseableValueError`` if ``find_unparseable_cells`` returns any rows."""
    if cell := find_unparseable_cells(raw_df, types).first():
        raise UnparseableValueError(
            f"{cell.column_name} holds {cell.raw_value!r}, not a {types[cell.column_name]}"
        )


def apply_types(
    raw_df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Cast string columns to ``types``. Unparseable values become null, or raise an error if ``strict``."""
    if strict:
        validate_parseable(raw_df, types)
    cast_exprs = (
        f"{PARSERS.get(dtype, empty_as_null)(name)} AS {name}"
        for name, dtype in types.items()
    )
    return raw_df.selectExpr(*cast_exprs)


def stage_snapshots(raw_df: DataFrame, options: Options = Options()) -> DataFrame:
    """Cast the snapshots, keeping every row, and strip the backslashes the export leaves in names and titles."""
    unescaped_cols = {
        name: expr(rf"replace({name}, '\\', '')")
        for name in ("creator_name", "product_name")
    }
    return apply_types(raw_df, SNAPSHOT_TYPES, options.strict).withColumns(
        unescaped_cols
    )


def stage_shipments(
    raw_df: DataFrame, staff_map: DataFrame, options: Options = Options()
) -> DataFrame:
    """Cast the shipments, keep those with both a creator and a staff member, and add the staff user id.

    The id on the row takes precedence over the one looked up by name in ``staff_map``. A duplicate name in
    the map fans out the join and duplicates its shipments.
    """
    handle_expr = "replace(koc_kol, '@', '')"
    for typo, correction in options.handle_fixes.items():
        handle_expr = (
            f"replace({handle_expr}, {sql_literal(typo)}, {sql_literal(correction)})"
        )
    return (
        apply_types(raw_df, SHIPMENT_TYPES, options.strict)
        .filter(f"{has_text('koc_kol')} AND {has_text('pic')}")
        .join(stage_staff_ids(staff_map), "pic", "left")
        .selectExpr(
            "ngay_duyet_mau",
            f"trim({handle_expr}) AS koc_kol",
            "pic",
            f"coalesce(trim(phan_loai_creator), '{DEFAULT_CLASS}') AS phan_loai_creator",
            "nguon_yeu_cau",
            "ten_san_pham",
            "sl",
            "sheet",
            "so_video",
            "ma_don_hang",
            "vi_tri",
            "cost",
            "campaign_id",
            "agency_id",
            "user_id AS user_id_nguon",
            "coalesce(user_id, mapped_id) AS pic_user_id",
            "koc_booking_content_id",
            *PII_COLUMNS,
        )
    )


def stage_staff_ids(staff_map: DataFrame) -> DataFrame:
    """Stage the manually maintained mapping from staff name (``pic``) to raw and parsed user id."""
    return staff_map.selectExpr(
        "pic_trong_send_sample AS pic",
        f"{empty_as_null('user_id')} AS mapped_text",
        f"{read_bigint('user_id')} AS mapped_id",
    )


def build_staff_dimension(accounts: DataFrame) -> DataFrame:
    """Return one row per parsed account id. If raw ids collide, such as 7 and 07, keep the max string."""
    column_map = {"username": "username", "team_phong_ban": "team", "status": "status"}
    valid_df = accounts.selectExpr("*", f"{read_bigint('id')} AS user_id").filter(
        "user_id IS NOT NULL"
    )
    agg_exprs = {
        name: f"max_by({trimmed_or_null(source)}, id)"
        for name, source in column_map.items()
    }
    return summarize(valid_df, ["user_id"], **agg_exprs)
