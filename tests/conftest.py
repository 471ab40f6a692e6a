from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ledgerstar.session import build_session

    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ledgerstar-tests-")
    session = build_session("local[4]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def feed(spark, tmp_path_factory):
    """A folder with made-up stored tables and deliveries."""
    from made_feed import write_feed

    folder = tmp_path_factory.mktemp("feed")
    write_feed(spark, folder)
    return str(folder)


@pytest.fixture(scope="session")
def loaded(spark, feed):
    """The warehouse and outcomes of loading the whole feed in one call."""
    from ledgerstar.plans import loading

    return loading.load_deliveries(spark, feed)
