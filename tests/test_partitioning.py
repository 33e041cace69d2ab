"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import reports, search, validation
from deskpulse.sources.tables import load_tables


@pytest.mark.parametrize("parts", [1, 7])
def test_reports_survive_repartitioning(spark, parts):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    t = load_tables(spark, data_dir)
    shuffled = t.requests.repartition(parts, F.rand(1)).orderBy(F.rand(2))
    valid_a = validation.valid_requests(t.requests)
    valid_b = validation.valid_requests(shuffled)
    policies = validation.split_policies(t.policies)[0]
    for build in (lambda v: reports.sla_metrics(v, policies), lambda v: reports.agent_performance(v, t.users),
                  lambda v: reports.department_workload(v, t.departments), reports.request_overview):
        a, b = build(valid_a), build(valid_b)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pa = search.critical_backlog(t.requests)
    pb = search.critical_backlog(shuffled)
    assert pa.exceptAll(pb).count() == 0


def test_valid_plus_quarantined_is_the_input(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = load_tables(spark, data_dir).requests
    valid, invalid = validation.split_requests(raw)
    assert valid.count() + invalid.count() == raw.count()
    assert valid.unionByName(invalid.drop("quarantine_reason")).exceptAll(
        validation.conform_requests(raw, keep_extra=True)).count() == 0
