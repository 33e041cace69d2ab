"""Files that lack a required column must fail the checks, not read as nulls."""

import os
import shutil

import pytest

from deskpulse.operators.validation import DataValidationError
from deskpulse.plans import refresh, reporting
from deskpulse.sources.sinks import current_version


@pytest.fixture(scope="module")
def lacking(spark, sf_small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("lacking")
    for name in ("users", "departments", "sla_policies"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), folder)
    spark.read.parquet(f"{sf_small}/service_requests.parquet").drop("title").write.parquet(f"{folder}/service_requests.parquet")
    return str(folder)


def test_conforming_names_the_missing_column(spark, lacking):
    with pytest.raises(DataValidationError, match="title"):
        reporting.conform_requests(spark, lacking)


def test_refresh_quarantines_every_ticket_of_the_extract(spark, lacking, tmp_path):
    counts = {r["table_name"]: r["row_count"] for r in refresh.refresh_reports_job(spark, lacking, target=str(tmp_path / "a")).collect()}
    extract = refresh.extract_requests_job(spark, lacking).count()
    assert extract and counts["analytics_invalid_requests"] == extract and counts["analytics_daily_volume"] > 0
    assert counts["analytics_agent_performance"] == counts["analytics_department_workload"] == 0
    published = tmp_path / "a" / "analytics_invalid_requests"
    rejected = spark.read.parquet(str(published / "versions" / current_version(spark, str(published))))
    assert "title" not in rejected.columns and rejected.select("quarantine_reason").distinct().count() == 1
