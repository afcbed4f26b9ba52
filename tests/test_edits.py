"""Edits from the request log against applying them one at a time."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parlour.functions.groups import linked_groups
from parlour.operators import edits as E
from parlour.sources.tables import Tables


def test_groups_of_long_chains(spark):
    chain = list(range(60))
    random.Random(1).shuffle(chain)
    links = [(m, k) for i, m in enumerate(chain) for k in (i, i + 1)] + [(100, 900), (101, 901), (102, 901)]
    groups: dict[int, set] = {}
    for r in linked_groups(spark.createDataFrame(links, "member long, key long")).collect():
        groups.setdefault(r["group"], set()).add(r["member"])
    assert sorted(map(sorted, groups.values())) == [sorted(chain), [100], [101, 102]]


def test_emails_move_between_accounts_in_order(spark):
    """Made-up accounts and claims, many of them for the same few emails."""
    rng = random.Random(2)
    stored = [(i, f"{'Ab'[i % 2]}{i}@example.org") for i in range(60)]
    claims = []
    for seq in range(150):
        near = rng.randrange(60)
        other = rng.choice([near, near + 1, near + 2, near + 100]) % 160
        claims.append((seq, near, rng.choice(["A", "b", "a"]) + f"{other}@example.org"))
    claims.append((200, 5, None))
    held, refused = {i: e.lower() for i, e in stored}, set()
    for seq, member, email in claims[:-1]:
        if any(e == email.lower() for m, e in held.items() if m != member):
            refused.add(seq)
        else:
            held[member] = email.lower()
    assert 5 < len(refused) < 145
    got = E.taken_emails(spark.createDataFrame(claims, "seq long, member long, email string"),
                         spark.createDataFrame(stored, "member long, email string"))
    assert sorted(r["seq"] for r in got.collect()) == sorted(refused)


def test_tables_match_edits_made_one_at_a_time(spark, mid_dir):
    t = Tables(spark, mid_dir)
    judged = E.judge_edits(t).cache()
    done = {r["seq"]: r for r in judged.collect()}
    assert judged.count() == len(done) == t["change_requests"].filter(
        F.col("kind").isin(*E.EDITS)).select("seq").distinct().count()

    staff = {r["id"]: r.asDict() for r in t["staff_accounts"].collect()}
    clients = {r["id"]: r.asDict() for r in t["client_accounts"].collect()}
    photos = {r["id"]: r.asDict() for r in t["memorial_photos"].collect()}
    for seq in sorted(done):
        r = done[seq]
        key, reason = r["row_id"], None
        accounts = {"client_profile": clients, "staff_edit": staff}.get(r["kind"])
        if accounts is not None:
            fields = ["fname", "lname", "email", "phone", "address"] if accounts is clients \
                else ["fname", "lname", "email", "role", "branch_id", "status"]
            if accounts is clients and not all(r[c] for c in fields[:4]):
                reason = "missing_required"
            elif key not in accounts:
                reason = "unknown_row"
            elif r["email"] and any((a["email"] or "").lower().strip() == r["email"].lower().strip()
                                    for i, a in accounts.items() if i != key):
                reason = "email_taken"
            else:
                accounts[key].update({c: r[c] for c in fields})
                if accounts is clients:
                    accounts[key]["email"] = r["email"].strip().lower()
                else:
                    accounts[key]["status"] = r["status"] or "active"
        elif r["kind"] == "staff_status":
            if r["status"] not in ("active", "inactive"):
                reason = "bad_value"
            elif key not in staff:
                reason = "unknown_row"
            else:
                staff[key]["status"] = r["status"]
        elif r["kind"] == "photo_caption":
            if key not in photos or photos[key]["memorial_id"] != r["memorial_id"]:
                reason = "unknown_row"
            else:
                photos[key]["caption"] = r["caption"] or None
        else:
            continue
        assert r["reject_reason"] == reason, r
    for name, rows in (("staff_accounts", staff), ("client_accounts", clients),
                       ("memorial_photos", photos)):
        got = {r["id"]: r.asDict() for r in E.edited_table(t[name], name, judged).collect()}
        assert got == rows, name
    emails = [c["email"].lower() for c in clients.values()]
    assert len(emails) == len(set(emails))
    judged.unpersist()
