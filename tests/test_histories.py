"""Station histories against plain SQL over whole tables, whatever the unit of time."""

from __future__ import annotations

import os

import pytest

from driftwood.plans import episodes, feature_store
from tests.helpers import rows_of, sql_rows

JOBS = [(episodes.bad_air_episodes, episodes.BAD_AIR_EPISODES_SQL),
        (feature_store.point_in_time_features, feature_store.POINT_IN_TIME_SQL)]


@pytest.mark.parametrize("job,sql", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    got = rows_of(job(spark.read.parquet(f"{tables}/station_readings.parquet")))
    assert got and got == sql_rows(tables, ["station_readings"], sql)


@pytest.mark.parametrize("job", [job for job, _ in JOBS])
def test_empty_table(spark, small_dir, job):
    assert job(spark.read.parquet(f"{small_dir}/station_readings.parquet").limit(0)).count() == 0
