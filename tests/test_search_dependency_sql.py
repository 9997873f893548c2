"""Search-result and dependency jobs against their DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from datatrail.plans import dependencies, dependencies_sql, search, search_sql
from tests.compare import assert_same
from tests.conftest import data_root

JOBS = [
    (search.search_results_ingest, search_sql.SEARCH_RESULTS_INGEST),
    (search.line_matches_ingest, search_sql.LINE_MATCHES_INGEST),
    (search.consolidate_search_batches, search_sql.CONSOLIDATE_SEARCH_BATCHES),
    (search.search_results_load, search_sql.SEARCH_RESULTS_LOAD),
    (dependencies.repository_worklist, dependencies_sql.REPOSITORY_WORKLIST),
    (dependencies.root_manifests, dependencies_sql.ROOT_MANIFESTS),
    (dependencies.repository_metadata, dependencies_sql.REPOSITORY_METADATA),
    (dependencies.repo_stats_latest, dependencies_sql.REPO_STATS_LATEST),
    (dependencies.transitive_dependents, dependencies_sql.TRANSITIVE_DEPENDENTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip(f"{base} is missing")
    assert_same(job(spark, base), base, sql)
