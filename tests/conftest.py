import os
import uuid
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterflow.session import build_session
from meterflow.sources.tables import SCHEMAS
from meterflow.sources.warehouse import StoredTable, Warehouse
from tests.rough_tables import write_dirty_copy


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -Duser.timezone=UTC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory):
    """Return the source table folders: the unmodified ``sample`` and a dirty copy, ``rough``."""
    sample_dir = data_root / "sf0.01"
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(sample_dir, dirty_dir)
    return {"sample": str(sample_dir), "rough": str(dirty_dir)}


@pytest.fixture(scope="session")
def table(spark):
    """Build a small DataFrame from a DDL schema or source table name and tuple or dict rows."""

    def create_df(schema, *rows):
        spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
        records = [
            row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_once_at(monkeypatch):
    """Make the next write to a given table fail after writing its files but before committing."""

    def inject_failure(spec):
        original_commit = StoredTable._commit
        pending_failures = [spec.name]

        def failing_commit(self, contents):
            if pending_failures and str(self._root).endswith(f"/{spec.name}"):
                raise InterruptedError(pending_failures.pop())
            original_commit(self, contents)

        monkeypatch.setattr(StoredTable, "_commit", failing_commit)

    return inject_failure


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def plans_run(spark):
    """Run an action and return the text of all physical plans executed, including writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    def capture_plans(action):
        first_id = get_next_execution_id()
        action()
        executions = map(
            status_store.execution, range(first_id, get_next_execution_id())
        )
        plans = (
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        )
        return "\n".join(filter(None, plans))

    return capture_plans


@pytest.fixture(scope="session")
def rows_read(spark):
    """Run an action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()

    def count_input_rows(action):
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        # Skipped stages read no rows and are evicted from the status store first in a long session.
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            status_store.lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_rows
