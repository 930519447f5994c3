"""The stage audit reports the row counts of the separate jobs."""

from inciforge.plans import curation


def test_stage_audit_counts_the_plain_union(spark, sf0001):
    got = {r.stage: r for r in curation.stage_audit_job(spark, sf0001).collect()}
    assert all(r.removed == r.rows_in - r.rows_out >= 0 for r in got.values())
    kept = curation.dedup_hybrid_job(spark, sf0001).count()
    assert got["dedup_hybrid"].rows_out == got["normalize_prices"].rows_in == kept
