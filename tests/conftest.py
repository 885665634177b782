import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from smeltery.operators import joins, skew
from smeltery.session import build_session
from smeltery.sinks.namespaces import Namespace
from smeltery.sinks.tables import Table
from tests.awkward_extract import write_extract


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once and uses a large UTC offset to catch time zone dependence."""
    configs = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4,2]", configs)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def extracts(data_root, tmp_path_factory):
    shop_dir = data_root / "sf0.001"
    return {
        "shop": shop_dir,
        "large shop": data_root / "sf0.1",
        "awkward": write_extract(tmp_path_factory.mktemp("awkward"), like=shop_dir),
        "empty": write_extract(
            tmp_path_factory.mktemp("empty"), like=shop_dir, empty=True
        ),
    }


@pytest.fixture
def target(spark, tmp_path):
    """Return a namespace whose path contains a space and glob metacharacters."""
    return Namespace(spark, str(tmp_path / "my [tables]"))


@pytest.fixture(params=["before", "after"])
def stopping(request):
    """Return a context manager, `stopping(table)`, that crashes the job just before or after its next commit to `table`."""
    original_publish = Table.publish

    @contextmanager
    def inject_failure(failing_table):
        def failing_publish(table, outcome, operation, *args):
            if table.folder != failing_table.folder or operation == "create":
                return original_publish(table, outcome, operation, *args)
            if request.param == "after":
                original_publish(table, outcome, operation, *args)
            raise RuntimeError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Table, "publish", failing_publish)
            yield

    return inject_failure


@pytest.fixture
def spread_out(spark, monkeypatch):
    """Force large-scale plans on small data: disable partition coalescing and broadcast joins, and split hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    configs = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in configs.items():
        spark.conf.set(key, value)
    yield
    for key in configs:
        spark.conf.unset(key)
