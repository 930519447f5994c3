"""Counts that jobs report while they run, compared with counts of their results."""

import pytest

from inciforge.plans import curation
from inciforge.reports import StageCounts


@pytest.mark.parametrize("job", [curation.dedup_merge_job, curation.dedup_fuzzy_job])
def test_removed_rows(spark, sf0001, job):
    counts = StageCounts()
    kept = job(spark, sf0001, counts=counts).count()
    assert counts["kept"]["rows"] == kept < counts["union"]["rows"] == curation.stacked(spark, sf0001).count()


def test_distinct_cas_numbers(spark, sf0001):
    counts = StageCounts()
    resolved = curation.resolve_synonyms_job(spark, sf0001, counts=counts)
    assert counts["harmonize"]["distinct_cas"] == resolved.where("canonical_cas <> ''").select("canonical_cas").distinct().count()
