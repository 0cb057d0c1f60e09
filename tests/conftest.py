import pytest

from beamsift.models import presets
from beamsift.models.datasets import PARTITIONS_SETTING
from beamsift.operators import ordering
from beamsift.session import build_session
from beamsift.sources.tables import SCHEMAS
from tests.awkward import make_edge_case_rows
from tests.support import append_parquet_file, make_separable_events


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Thousands of tiny queries do not benefit from the C2 JIT compiler or high parallelism.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        PARTITIONS_SETTING: "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("beamsift-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(setting, monkeypatch):
    """Force large-table code paths on small inputs and use a non-UTC session time zone."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    setting("spark.sql.session.timeZone", "America/New_York")
    monkeypatch.setattr(ordering, "SLICE_ROWS", 8)


@pytest.fixture
def small_models(monkeypatch):
    """Scale down the model presets to speed up tests of the jobs that use them."""
    gbt_presets = (
        presets.BASELINE_GBT_PARAMS,
        presets.WEIGHTED_GBT_PARAMS,
        presets.TUNED_GBT_PARAMS,
        presets.STACK_GBT_PARAMS,
        presets.STACK_META_GBT_PARAMS,
    )
    for preset in gbt_presets:
        monkeypatch.setitem(preset, "maxIter", 3)
    for preset in (presets.FOREST_PARAMS, presets.STACK_FOREST_PARAMS):
        monkeypatch.setitem(preset, "numTrees", 20)
    for preset in (*gbt_presets, presets.FOREST_PARAMS, presets.STACK_FOREST_PARAMS):
        monkeypatch.setitem(preset, "maxDepth", 2)
    for preset in (presets.NETWORK_PARAMS, presets.LOGISTIC_PARAMS):
        monkeypatch.setitem(preset, "maxIter", 10)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in make_edge_case_rows().items():
        append_parquet_file(tables_dir, table, rows[::2])
        append_parquet_file(tables_dir, table, rows[1::2])
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_parquet_file(tables_dir, table, [])
    return str(tables_dir)


@pytest.fixture(scope="session")
def archive_rows() -> list[dict]:
    return make_separable_events(600)


@pytest.fixture(scope="session")
def separable_tables(tmp_path_factory, archive_rows) -> str:
    tables_dir = tmp_path_factory.mktemp("separable")
    append_parquet_file(tables_dir, "collisions", archive_rows)
    return str(tables_dir)
