"""Approximate jobs against exact brute-force answers, and laws of the landing readers."""

import os

from playlake import jobs


def test_archive_audit_law(spark, sf001):
    for r in jobs.archive_ingest_audit(spark, sf001).collect():
        assert r.successes + r.failures + r.directories == r.entries


def test_source_coverage_counts_flags(spark, sf001):
    for r in jobs.source_coverage(spark, sf001).collect():
        flags = [r.in_listing, r.in_store, r.in_stats, r.in_archive, r.in_prices, r.in_players]
        assert r.sources == sum(bool(f) for f in flags) and r.sources >= 1
