"""Report documents round-trip to their reports; upload rules, freed files
and row rules on hand-made rows."""

from __future__ import annotations

import json

from parlour.operators import media as MD
from parlour.operators import reports as R
from parlour.plans import documents as D
from parlour.plans.config import AS_OF, SUPERADMIN
from parlour.sources.tables import Tables
from tests.oracle import rows_of_spark


def test_dashboard_document_holds_each_report_in_order(spark, mid_dir):
    t = Tables(spark, mid_dir)
    doc = D.dashboard_document_of(t, AS_OF, SUPERADMIN).first()
    counts = R.dashboard_counts(t, SUPERADMIN).first()
    assert doc.totalReservations == counts.totalReservations
    assert [tuple(r) for r in doc.monthly] == [tuple(r) for r in
                                               R.monthly_trend(t, AS_OF, SUPERADMIN).collect()]
    assert [r.category for r in doc.byCategory] == ["wood", "metal"]
    assert [r.id for r in doc.branchSummary] == [1, 2]
    text = D.as_json(D.dashboard_document_of(t, AS_OF, SUPERADMIN)).first().document
    assert json.loads(text)["totalCaskets"] == counts.totalCaskets


def test_period_and_analytics_documents(spark, mid_dir):
    t = Tables(spark, mid_dir)
    period = D.period_report_document_of(t, AS_OF, SUPERADMIN).first()
    assert str(period.dateFrom) == "2025-12-01" and str(period.dateTo) == "2026-12-01"
    assert period.branches == [1, 2]
    assert sorted(tuple(r) for r in period.byCatBranch) == sorted(
        rows_of_spark(R.revenue_by_branch_category(t, AS_OF, SUPERADMIN)))
    picked = D.period_report_document_of(t, AS_OF, SUPERADMIN, branch=2).first()
    assert picked.branches == [2] and {r.branch_id for r in picked.stockSummary} == {2}
    analytics = D.analytics_document_of(t, AS_OF, SUPERADMIN).first()
    counts = [r["count"] for r in analytics.byServiceType]
    assert counts == sorted(counts, reverse=True)
    assert analytics.total_reservations == t["reservations"].count()


def test_upload_rules(spark):
    files = spark.createDataFrame(
        [(1, "Photo.JPG", "image/jpeg", 1000), (2, "anim.gif", "image/gif", 10),
         (3, "big.png", "image/png", 6 * 1024 * 1024), (4, "noext", "image/webp", 5),
         (5, ".hidden", "image/png", 5), (6, "doc.pdf", "application/pdf", 5),
         (7, "a.b.webp", None, 5)],
        "seq bigint, original_name string, mime_type string, size_bytes bigint")
    catalog = {r.seq: (r.reject_reason, r.stored_name) for r in MD.media_manifest(files).collect()}
    assert catalog == {1: (None, "casket_1.jpg"), 2: (None, "casket_2.gif"),
                       3: ("too_large", None), 4: (None, "casket_4.jpg"),
                       5: (None, "casket_5.jpg"), 6: ("bad_type", None), 7: ("bad_type", None)}
    memorial = {r.seq: r.reject_reason for r in MD.media_manifest(files, "memorial").collect()}
    assert memorial[2] == "bad_type" and memorial[1] is None


def test_freed_files_skip_empty_urls(spark):
    items = spark.createDataFrame([(1, "/u/a.jpg"), (2, ""), (3, None), (4, "/u/a.jpg")],
                                  "id bigint, image_url string")
    photos = spark.createDataFrame([(9, "/m/p.png")], "id bigint, photo_url string")
    got = sorted(tuple(r) for r in MD.released_media(deleted_caskets=items,
                                                      deleted_photos=photos).collect())
    assert got == [("/m/p.png", "memorial_photos", 9), ("/u/a.jpg", "caskets", 1),
                   ("/u/a.jpg", "caskets", 4)]
