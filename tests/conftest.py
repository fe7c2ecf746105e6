import pytest

from chartlake.session import build_session
from chartlake.sources.lake import Lake
from tests.odd_tables import write_edge_case_tables
from tests.support import get_generated_data_dir

# Spread even small datasets over several partitions, and use a non-UTC time zone to catch results that depend on it.
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

# Each stream and corpus job has its own session. Disabling artifact isolation lets them share compiled code.
PERFORMANCE_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.memory": "4g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    session = build_session(
        "local[*]",
        {
            **SPARK_CONF,
            **PERFORMANCE_CONF,
            "spark.sql.warehouse.dir": str(warehouse_dir),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.open(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def generated():
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
