"""Two successive refreshes against applying every request one at a time."""

from __future__ import annotations

from parlour.operators import intake
from parlour.plans import refresh
from parlour.plans.config import SECOND_NIGHT
from parlour.sources.snapshot import committed_tables, latest_snapshot
from parlour.sources.tables import Tables


def status(level):
    return "reserved" if level <= 0 else "limited" if level == 1 else "available"


def one_at_a_time(t):
    """Final (stock, status) of every item and candles of every memorial."""
    items = {r["id"]: r for r in t["caskets"].collect()}
    branch = {k: r["branch_id"] for k, r in items.items()}
    stock = {k: r["stock"] for k, r in items.items()}
    state = {k: r["status"] for k, r in items.items()}
    times = {r["seq"]: r["ts"] for r in t["booking_requests"].collect()}
    booked = intake.booking_intake(t["booking_requests"]).filter("reject_reason IS NULL").collect()
    moves = {r["seq"]: r for r in t["transfer_requests"].collect()}
    for night in (True, False):
        for r in booked:
            k = r["r_casket_id"]
            if k in stock and (times[r["seq"]] < SECOND_NIGHT) == night:
                if stock[k] is not None:
                    stock[k] = max(stock[k] - 1, 0)
                state[k] = "available" if stock[k] is None else status(stock[k] - 1)
        for _, r in sorted(moves.items()):
            k, n, ends = r["casket_id"], r["quantity"], (r["from_branch_id"], r["to_branch_id"])
            if (r["ts"] < SECOND_NIGHT) == night and stock.get(k) is not None and n and n > 0 \
                    and r["actor_role"] == "superadmin" and set(ends) == {1, 2} and branch[k] == ends[0] and n <= stock[k]:
                stock[k] -= n
                state[k] = status(stock[k] - n)
    lit = {(r["memorial_id"], r["event_id"]) for r in t["candle_events"].collect()}
    candles = {r["id"]: r["candles"] for r in t["memorials"].collect()}
    for memorial, _ in lit:
        if candles.get(memorial) is not None:
            candles[memorial] += 1
    return {("caskets", k, stock[k], state[k]) for k in items} \
        | {("memorials", k, n, None) for k, n in candles.items()}


def test_second_night_builds_on_the_first(spark, mid_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "new_run_dir", lambda *_: str(tmp_path / "nights"))
    t = Tables(spark, mid_dir)
    got = [tuple(r) for r in refresh.successive_refresh(spark, mid_dir).collect()]
    want = one_at_a_time(t)
    assert len(got) == len(want) and set(got) == want

    final = committed_tables(spark, latest_snapshot(spark, str(tmp_path / "nights")))
    accepted = intake.booking_intake(t["booking_requests"]).filter("reject_reason IS NULL").count()
    assert final["reservations"].count() == t["reservations"].count() + accepted
    moved = final["inventory_transfers"].count()
    assert moved > 0 and final["caskets"].count() == t["caskets"].count() + moved
    assert final["audit_log"].count() == t["audit_log"].count() + moved
    for name in ("reservations", "caskets", "inventory_transfers", "audit_log"):
        assert final[name].count() == final[name].select("id").distinct().count(), name
