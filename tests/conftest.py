from collections import namedtuple

import pytest

from sampletrail.plans.loads import load_lookups, load_raw
from sampletrail.plans.runs import run_build
from sampletrail.plans.warehouse import Warehouse
from sampletrail.session import build_session
from sampletrail.sources.systems import ExportFolder
from tests.odd_tables import generate_edge_case_tables
from tests.support import COARSE_LAYOUT, get_test_data_dir, write_exports

Built = namedtuple("Built", "exports warehouse")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, which are fastest with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("sampletrail-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_broadcast(configure):
    """Disable broadcast joins, as if every lookup table exceeded the size threshold."""
    configure(
        {
            "spark.sampletrail.broadcastLimitBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["odd", "sf0.01"])
def built(request, spark, odd_exports, tmp_path_factory):
    """Build a warehouse from an export directory and return the paths of both."""
    export_dir = (
        odd_exports if request.param == "odd" else get_test_data_dir(request.param)
    )
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built"), COARSE_LAYOUT)
    source = ExportFolder(spark, export_dir)
    load_raw(warehouse, source)
    load_lookups(warehouse, source)
    run_build(warehouse)
    return Built(export_dir, warehouse.root)
