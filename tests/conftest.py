from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbflow.jobs import JOBS
from kerbflow.session import build_session
from kerbflow.sources.folders import Folder
from kerbflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import SimulatedCrash, data_root, settings, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # DST starts within the test data's date range in this zone, which exposes time zone dependencies.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of generated tables with two months of history for 100 cities."""
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables covering boundary values, ties, nulls and duplicates."""
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def job_results(spark, data_dir, request):
    """Futures for the jobs used by the module's selected tests. Small jobs mostly wait, so they run concurrently."""
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as if every table were large."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def stop_while_writing(monkeypatch):
    """Inject a crash into a table's next overwrite, after old data is moved out but before new data is moved in."""

    def inject_crash(table):
        original_move_into = Folder.move_into
        removed_paths = []

        def failing_move_into(self, source, target):
            if source.startswith(table.folder):
                removed_paths.append(source)
            elif removed_paths and target == table.folder:
                monkeypatch.setattr(Folder, "move_into", original_move_into)
                raise SimulatedCrash
            original_move_into(self, source, target)

        monkeypatch.setattr(Folder, "move_into", failing_move_into)

    return inject_crash
