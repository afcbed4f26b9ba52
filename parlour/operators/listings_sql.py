"""Reference SQL for the listings, as plain DuckDB over views named like the
tables, with the scheduled parameters written in.

Folded search text is strip_accents(lower(x)); folded keys also rtrim.
Features decode to a list only when the stored JSON is an array.
"""

_FEATURES = """CASE WHEN json_type(features::JSON) = 'ARRAY'
            THEN from_json(features, '["VARCHAR"]') END"""

CATALOG_SEARCH_SQL = f"""
SELECT id, branch_id, name, category, material, price, stock, status, {_FEATURES} AS features
FROM caskets
WHERE (branch_id = 1 OR branch_id IS NULL) AND category = 'wood'
  AND (strip_accents(lower(name)) LIKE '%narra%'
       OR strip_accents(lower(material)) LIKE '%narra%'
       OR strip_accents(lower(description)) LIKE '%narra%')
ORDER BY price, id
"""

RESERVATION_SEARCH_SQL = """
SELECT id, branch_id, fname, lname, email, phone, status, created_at
FROM reservations
WHERE status = 'confirmed'
  AND (strip_accents(lower(fname)) LIKE '%pena%' OR strip_accents(lower(lname)) LIKE '%pena%'
       OR strip_accents(lower(email)) LIKE '%pena%' OR strip_accents(lower(phone)) LIKE '%pena%')
ORDER BY created_at DESC, id DESC
"""

MEMORIAL_SEARCH_SQL = """
SELECT id, branch_id, name, created_at FROM memorials
WHERE branch_id = 1 AND strip_accents(lower(name)) LIKE '%ana%'
ORDER BY created_at DESC, id DESC
"""

SCOPED_RESERVATIONS_SQL = """
SELECT id, branch_id FROM reservations WHERE branch_id IN (1, 2)
"""

SCOPED_RESERVATIONS_BRANCH_ADMIN_SQL = """
SELECT id, branch_id FROM reservations WHERE branch_id = 2
"""

CLIENT_PROFILES_FOR_BOOKINGS_SQL = """
SELECT id, fname, lname, email, phone, address, created_at FROM client_accounts
WHERE id IN (SELECT client_id FROM reservations WHERE client_id IS NOT NULL)
"""

CLIENT_HISTORY_SQL = """
SELECT r.client_id, r.id, r.casket_name, r.service_date, r.service_type, r.deceased_name,
       r.payment_method, r.payment_reference, r.payment_status, r.status, r.price_total,
       r.price_advance, r.price_balance, r.installment_plan, r.installment_months,
       r.installment_monthly, r.created_at, r.branch_id
FROM reservations r WHERE r.client_id IN (SELECT id FROM client_accounts)
ORDER BY r.client_id, r.created_at DESC, r.id DESC
"""

CASKET_INCLUSION_LIST_SQL = """
SELECT id, casket_id, item_name, quantity, unit FROM casket_inclusions
WHERE casket_id IN (SELECT id FROM caskets WHERE branch_id = 1)
ORDER BY casket_id, id
"""

BRANCH_LIST_SQL = """
SELECT id, name, address, phone, email, manager_name, status FROM branches
WHERE id IN (1, 2) ORDER BY id
"""

INVENTORY_LISTING_SQL = f"""
SELECT c.id, c.branch_id, b.name AS branch_name, c.name, c.category, c.price, c.stock, c.status,
       CASE WHEN c.features IS NULL THEN []::VARCHAR[] ELSE {_FEATURES} END AS features,
       (SELECT count(*) FROM casket_inclusions i WHERE i.casket_id = c.id)::BIGINT
           AS inclusions_count
FROM caskets c LEFT JOIN branches b ON b.id = c.branch_id
WHERE c.branch_id IN (1, 2) AND c.category IN ('wood', 'metal')
ORDER BY c.branch_id, CASE c.category WHEN 'wood' THEN 1 ELSE 2 END,
         strip_accents(lower(rtrim(c.name))), c.id
"""

CATALOG_WITH_INCLUSIONS_SQL = f"""
SELECT c.id, c.name, c.category, c.price, c.stock,
       CASE WHEN c.features IS NULL THEN []::VARCHAR[] ELSE {_FEATURES} END AS features,
       coalesce((SELECT list({{'id': i.id, 'item_name': i.item_name, 'quantity': i.quantity,
                              'unit': i.unit}} ORDER BY i.id)
                 FROM casket_inclusions i WHERE i.casket_id = c.id), []) AS inclusions
FROM caskets c WHERE c.branch_id = 1 ORDER BY c.id
"""

MESSAGE_THREAD_SQL = """
SELECT m.id, m.sender_id, m.sender_role, m.branch_id, m.message, m.status, m.msg_type,
       m.created_at, u.fname, u.lname, u.username, u.role AS user_role, b.name AS branch_name
FROM inventory_messages m
JOIN staff_accounts u ON u.id = m.sender_id
LEFT JOIN branches b ON b.id = m.branch_id
WHERE m.branch_id = 2
ORDER BY m.created_at, m.id
"""

STAFF_DIRECTORY_SQL = """
SELECT u.id, u.fname, u.lname, u.username, u.email, u.role, u.branch_id, b.name AS branch_name,
       u.status, u.last_login, u.created_at
FROM staff_accounts u LEFT JOIN branches b ON b.id = u.branch_id ORDER BY u.id
"""

RESOLVE_ACCOUNTS_SQL = """
WITH ids AS (
  SELECT DISTINCT "user" AS identifier FROM audit_log
  WHERE action = 'LOGIN' AND "user" IS NOT NULL
), hit AS (
  SELECT i.identifier, min(u.id) AS id
  FROM ids i LEFT JOIN staff_accounts u
    ON u.status = 'active'
   AND (strip_accents(lower(rtrim(u.username))) = strip_accents(lower(rtrim(i.identifier)))
        OR strip_accents(lower(rtrim(u.email))) = strip_accents(lower(rtrim(i.identifier))))
  GROUP BY i.identifier
)
SELECT h.identifier, h.id, b.name AS branch_name
FROM hit h LEFT JOIN staff_accounts u ON u.id = h.id LEFT JOIN branches b ON b.id = u.branch_id
"""

RECENT_AUDIT_SQL = """
SELECT id, branch_id, "user", action, details, ip, created_at FROM audit_log
WHERE branch_id = 2 ORDER BY created_at DESC, id DESC LIMIT 50
"""

BRANCH_AUDIT_SQL = """
SELECT branch, id, branch_id, "user", action, details, ip, created_at FROM (
  SELECT q.branch, a.*, row_number() OVER (PARTITION BY q.branch
                                           ORDER BY a.created_at DESC, a.id DESC) AS rn
  FROM (SELECT 1::BIGINT AS branch UNION ALL SELECT 2::BIGINT) q
  JOIN audit_log a ON a.branch_id = q.branch OR a.branch_id IS NULL
) WHERE rn <= 30 ORDER BY branch, created_at DESC, id DESC
"""

BRANCH_RECENT_RESERVATIONS_SQL = """
SELECT id, branch_id, created_at, fname, lname, status, payment_status, price_total FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY created_at DESC, id DESC) AS rn
  FROM reservations WHERE branch_id IN (1, 2)
) WHERE rn <= 20 ORDER BY branch_id, created_at DESC, id DESC
"""

PHOTO_MODERATION_FEED_SQL = """
SELECT p.id, p.memorial_id, p.photo_url, p.caption, p.uploaded_by, p.created_at,
       m.name AS memorial_name, m.branch_id
FROM memorial_photos p JOIN memorials m ON m.id = p.memorial_id
ORDER BY p.created_at DESC NULLS LAST, p.id DESC
"""
