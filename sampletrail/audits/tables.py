"""Post-run statistics for the warehouse tables."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize
from sampletrail.operators.unions import union_with_label
from sampletrail.plans.graph import StoredModels
from sampletrail.plans.warehouse import PUBLISHED_TABLES, Warehouse
from sampletrail.schemas import SOURCE_COLUMNS


def collect_table_stats(
    warehouse: Warehouse, test_results: Sequence[Mapping[str, Any]]
) -> DataFrame:
    """Return row counts, non-null value counts and a summary of ``test_results`` for each raw table and model."""
    models = StoredModels(warehouse, warehouse.options())
    derived_models = {
        "stage_shipments": models.shipments,
        "creator_name_resolve": models.resolved_names,
    }

    def get_table_stats(name: str) -> DataFrame:
        df = (
            derived_models[name]
            if name in derived_models
            else warehouse.table(name).read()
        )
        table_tests = [test for test in test_results if test["model"] == name]
        return summarize(
            df,
            [],
            row_count="count(*)",
            filled_values=" + ".join(f"count(`{column}`)" for column in df.columns),
            tests=f"{len(table_tests)}L",
            errors=f"{sum(test['status'] == 'error' for test in table_tests)}L",
            warnings=f"{sum(test['status'] == 'warn' for test in table_tests)}L",
            failures=f"{sum(test['failures'] for test in table_tests)}L",
        )

    def get_layer_stats(*names: str) -> DataFrame:
        return union_with_label(
            {name: get_table_stats(name) for name in names}, "table_name"
        )

    return union_with_label(
        {
            "raw": get_layer_stats(*SOURCE_COLUMNS),
            "model": get_layer_stats(*PUBLISHED_TABLES, *derived_models),
        },
        "layer",
    )
