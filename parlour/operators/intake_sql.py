"""Reference SQL for booking intake and stock depletion, as plain DuckDB over
views named like the tables.

White space follows a browser's definition (``WS`` below, in RE2 syntax);
text is trimmed of it, not only of spaces.
"""

WS = r"[\t\n\v\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"
NOT_WS_AT = WS.replace("[", "[^@", 1)


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def _clean(expr: str) -> str:
    tags = f"regexp_replace({expr}, '<[^>]*>', '', 'g')"
    quotes = f"regexp_replace({tags}, '[''\"`;]', '', 'g')"
    return f"substr({_trim(quotes)}, 1, 500)"


_EMAIL = f"^{NOT_WS_AT}+@{NOT_WS_AT}+\\.{NOT_WS_AT}+$"

_JUDGED = f"""
req AS (SELECT DISTINCT ON (seq) * FROM booking_requests ORDER BY seq),
judged AS (
  SELECT *, CASE
    WHEN fname IS NULL OR fname = '' OR lname IS NULL OR lname = '' OR email IS NULL
         OR email = '' OR phone IS NULL OR phone = '' THEN 'missing_required'
    WHEN NOT regexp_matches(email, '{_EMAIL}') THEN 'bad_email'
    WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) NOT BETWEEN 10 AND 12 THEN 'bad_phone'
    WHEN payment_method IS NULL OR payment_method = '' THEN 'missing_payment_method'
    WHEN payment_method <> 'walkin'
         AND (payment_reference IS NULL OR length({_trim('payment_reference')}) < 4)
      THEN 'bad_reference'
  END AS reject_reason
  FROM req
),
accepted AS (
  SELECT seq, coalesce(nullif(branch_id, 0), 1) AS branch_id, nullif(casket_id, 0) AS casket_id,
         coalesce(price_total, 0) AS price_total, coalesce(price_advance, 0) AS price_advance,
         ts AS created_at
  FROM judged WHERE reject_reason IS NULL
)"""

BOOKING_INTAKE_SQL = f"""
WITH {_JUDGED}
SELECT seq, reject_reason,
  CASE WHEN reject_reason IS NULL THEN coalesce(nullif(branch_id, 0), 1) END AS branch_id,
  CASE WHEN reject_reason IS NULL THEN coalesce(nullif(auth_client_id, 0), nullif(client_id, 0))
  END AS client_id,
  CASE WHEN reject_reason IS NULL THEN {_clean('fname')} END AS fname,
  CASE WHEN reject_reason IS NULL THEN {_clean('lname')} END AS lname,
  CASE WHEN reject_reason IS NULL THEN lower({_trim('email')}) END AS email,
  CASE WHEN reject_reason IS NULL THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS phone,
  CASE WHEN reject_reason IS NULL THEN
    CASE WHEN payment_method = 'walkin' THEN 'WALK-IN'
         ELSE {_trim("coalesce(payment_reference, '')")} END END AS payment_reference,
  CASE WHEN reject_reason IS NULL THEN coalesce(price_total, 0) END::DECIMAL(12,2) AS price_total
FROM judged
"""

_DEPLETE = """
SELECT c.id,
  CASE WHEN n.n IS NULL THEN c.stock WHEN c.stock IS NULL THEN NULL
       ELSE greatest(c.stock - n.n, 0) END::INTEGER AS stock,
  CASE WHEN n.n IS NULL THEN c.status
       WHEN c.stock IS NULL THEN 'available'
       WHEN greatest(c.stock - n.n, 0) - 1 <= 0 THEN 'reserved'
       WHEN greatest(c.stock - n.n, 0) - 1 = 1 THEN 'limited'
       ELSE 'available' END AS status
FROM caskets c LEFT JOIN n ON n.casket_id = c.id
"""

STOCK_DEPLETION_SQL = """
WITH n AS (SELECT casket_id, count(*) AS n FROM reservations
           WHERE casket_id IS NOT NULL GROUP BY casket_id)
""" + _DEPLETE

DEPLETION_AFTER_INTAKE_SQL = f"""
WITH {_JUDGED},
booked AS (SELECT casket_id FROM reservations UNION ALL SELECT casket_id FROM accepted),
n AS (SELECT casket_id, count(*) AS n FROM booked WHERE casket_id IS NOT NULL GROUP BY casket_id)
""" + _DEPLETE

REVENUE_AFTER_INTAKE_SQL = f"""
WITH {_JUDGED},
rows AS (
  SELECT branch_id, casket_id, price_total, price_advance, created_at FROM reservations
  UNION ALL
  SELECT branch_id, casket_id, price_total, price_advance, created_at FROM accepted
)
SELECT b.name AS branch_name, b.id AS branch_id, c.category,
       count(*)::BIGINT AS total_reservations,
       sum(r.price_total)::DECIMAL(22,2) AS revenue,
       sum(r.price_advance)::DECIMAL(22,2) AS collected
FROM rows r
JOIN branches b ON b.id = r.branch_id
JOIN caskets c ON c.id = r.casket_id
WHERE r.branch_id IN (1, 2) AND c.category IN ('wood', 'metal')
  AND CAST(r.created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-12-01'
GROUP BY b.name, b.id, c.category
ORDER BY b.id, CASE c.category WHEN 'wood' THEN 1 ELSE 2 END
"""

# The order-free rules of transfer admission and the per-item walk in seq
# order, as a recursive query.
_WALK = """
req AS (SELECT DISTINCT ON (seq) * FROM transfer_requests ORDER BY seq),
j AS (
  SELECT r.*, c.stock AS stock0, c.name AS item_name, c.id IS NOT NULL AS known,
    CASE WHEN r.actor_role IS DISTINCT FROM 'superadmin' THEN 'not_allowed'
         WHEN r.casket_id IS NULL OR r.from_branch_id IS NULL OR r.to_branch_id IS NULL
              OR r.quantity IS NULL OR r.quantity = 0 THEN 'missing_field'
         WHEN r.quantity < 0 THEN 'bad_quantity'
         WHEN r.from_branch_id NOT IN (1, 2) OR r.to_branch_id NOT IN (1, 2) THEN 'bad_branch'
         WHEN r.from_branch_id = r.to_branch_id THEN 'same_branch'
         WHEN c.id IS NULL OR c.branch_id IS NULL OR c.branch_id <> r.from_branch_id
           THEN 'not_at_source'
    END AS static_reason
  FROM req r LEFT JOIN caskets c ON c.id = r.casket_id
),
o AS (SELECT *, row_number() OVER (PARTITION BY casket_id ORDER BY seq) AS pos
      FROM j WHERE known),
walk AS (
  SELECT casket_id, pos, seq,
    (static_reason IS NULL AND stock0 IS NOT NULL AND quantity <= stock0) AS ok,
    CASE WHEN static_reason IS NULL AND stock0 IS NOT NULL AND quantity <= stock0
         THEN stock0 - quantity ELSE stock0 END AS stock
  FROM o WHERE pos = 1
  UNION ALL
  SELECT o.casket_id, o.pos, o.seq,
    (o.static_reason IS NULL AND w.stock IS NOT NULL AND o.quantity <= w.stock),
    CASE WHEN o.static_reason IS NULL AND w.stock IS NOT NULL AND o.quantity <= w.stock
         THEN w.stock - o.quantity ELSE w.stock END
  FROM walk w JOIN o ON o.casket_id = w.casket_id AND o.pos = w.pos + 1
),
result AS (
  SELECT j.*, w.stock AS stock_after,
    coalesce(j.static_reason,
             CASE WHEN NOT coalesce(w.ok, false) THEN 'insufficient_stock' END) AS reject_reason
  FROM j LEFT JOIN walk w ON w.seq = j.seq
)"""

TRANSFER_ADMISSION_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT seq, casket_id, reject_reason, stock_after::INTEGER AS stock_after FROM result
"""

AUDIT_EVENTS_SQL = f"""
WITH RECURSIVE {_WALK}
SELECT seq, NULL::BIGINT AS branch_id, actor_name AS "user", 'INVENTORY_TRANSFER' AS action,
       'Transferred ' || quantity || 'x ' || item_name || ' from branch #' || from_branch_id
         || ' to #' || to_branch_id AS details,
       ip, ts AS created_at
FROM result WHERE reject_reason IS NULL
"""

TRANSFER_HISTORY_SQL = f"""
WITH RECURSIVE {_WALK},
ledger AS (SELECT seq AS id, casket_id, from_branch_id, to_branch_id, quantity,
                  actor_name AS transferred_by, ts AS created_at
           FROM result WHERE reject_reason IS NULL
             AND (from_branch_id = 1 OR to_branch_id = 1)
           ORDER BY created_at DESC, id DESC LIMIT 100)
SELECT l.*, c.name AS casket_name, bf.name AS from_branch, bt.name AS to_branch
FROM ledger l
LEFT JOIN caskets c ON c.id = l.casket_id
LEFT JOIN branches bf ON bf.id = l.from_branch_id
LEFT JOIN branches bt ON bt.id = l.to_branch_id
ORDER BY l.created_at DESC, l.id DESC
"""
