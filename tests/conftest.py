import os
import tempfile

import pytest

from demandcast.session import build_session

TABLES = ["store_sales", "products", "stores", "store_traffic", "forecast_requests",
          "submitted_forecasts", "sales_feed"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="demandcast-tests", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="demandcast-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
