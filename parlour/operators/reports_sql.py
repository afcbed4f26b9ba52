"""Reference SQL for the reports, as plain DuckDB over views named like the
tables, with the scheduled parameters written in. Tests run each statement
and compare it with the Spark report.

Folding for free-text groups is lower(strip_accents(rtrim(x))).
"""

REVENUE_BY_BRANCH_CATEGORY_SQL = """
SELECT b.name AS branch_name, b.id AS branch_id, c.category,
       count(*)::BIGINT AS total_reservations,
       sum(r.price_total)::DECIMAL(22,2) AS revenue,
       sum(r.price_advance)::DECIMAL(22,2) AS collected
FROM reservations r
JOIN branches b ON b.id = r.branch_id
JOIN caskets c ON c.id = r.casket_id
WHERE r.branch_id IN (1, 2) AND c.category IN ('wood', 'metal')
  AND CAST(r.created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-12-01'
GROUP BY b.name, b.id, c.category
ORDER BY b.id, CASE c.category WHEN 'wood' THEN 1 ELSE 2 END
"""

MONTHLY_REVENUE_BY_BRANCH_SQL = """
SELECT strftime(r.created_at, '%Y-%m') AS month, b.name AS branch_name, b.id AS branch_id,
       count(*)::BIGINT AS count, sum(r.price_total)::DECIMAL(22,2) AS revenue
FROM reservations r JOIN branches b ON b.id = r.branch_id
WHERE r.branch_id IN (1, 2)
  AND CAST(r.created_at AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-12-01'
GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

STOCK_BY_BRANCH_CATEGORY_SQL = """
SELECT b.name AS branch_name, b.id AS branch_id, c.category,
       count(*)::BIGINT AS casket_types, coalesce(sum(c.stock), 0)::BIGINT AS total_stock,
       min(c.price)::DECIMAL(12,2) AS min_price, max(c.price)::DECIMAL(12,2) AS max_price
FROM caskets c JOIN branches b ON b.id = c.branch_id
WHERE c.branch_id IN (1, 2) AND c.category IN ('wood', 'metal')
GROUP BY 1, 2, 3 ORDER BY 2, CASE c.category WHEN 'wood' THEN 1 ELSE 2 END
"""

DASHBOARD_COUNTS_SQL = """
SELECT
  (SELECT count(*) FROM caskets WHERE branch_id IN (1, 2))::BIGINT AS totalCaskets,
  (SELECT coalesce(sum(stock), 0) FROM caskets WHERE branch_id IN (1, 2))::BIGINT AS totalStock,
  (SELECT count(*) FROM reservations WHERE branch_id IN (1, 2))::BIGINT AS totalReservations,
  (SELECT count(*) FROM reservations WHERE branch_id IN (1, 2) AND status = 'pending')::BIGINT
      AS pendingReservations,
  (SELECT count(*) FROM memorials WHERE branch_id IN (1, 2))::BIGINT AS totalMemorials,
  (SELECT count(*) FROM staff_accounts WHERE branch_id IN (1, 2) OR branch_id IS NULL)::BIGINT
      AS totalUsers
"""

VERIFIED_REVENUE_SQL = """
SELECT coalesce(sum(price_total), 0)::DECIMAL(22,2) AS totalRevenue,
       coalesce(sum(price_advance), 0)::DECIMAL(22,2) AS totalCollected,
       coalesce(sum(price_balance), 0)::DECIMAL(22,2) AS totalOutstanding
FROM reservations WHERE branch_id IN (1, 2) AND payment_status = 'verified'
"""

MONTHLY_TREND_SQL = """
SELECT strftime(min(created_at), '%b %Y') AS month, count(*)::BIGINT AS count,
       sum(price_total)::DECIMAL(22,2) AS revenue
FROM reservations
WHERE branch_id IN (1, 2) AND created_at >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY strftime(created_at, '%Y-%m') ORDER BY strftime(created_at, '%Y-%m')
"""

STOCK_BY_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS count, coalesce(sum(stock), 0)::BIGINT AS totalStock
FROM caskets WHERE branch_id IN (1, 2) GROUP BY status
"""

STOCK_BY_CATEGORY_SQL = """
SELECT category, count(*)::BIGINT AS casket_types, coalesce(sum(stock), 0)::BIGINT AS total_stock,
       ((((sum(price * 100)::HUGEINT * 20000) + count(price)) // (2 * count(price)))::DECIMAL(38,0)
         * 0.000001::DECIMAL(7,6))::DECIMAL(16,6) AS avg_price
FROM caskets WHERE branch_id IN (1, 2) AND category IN ('wood', 'metal')
GROUP BY category ORDER BY CASE category WHEN 'wood' THEN 1 ELSE 2 END
"""

BRANCH_SUMMARY_SQL = """
WITH bookings AS (
  SELECT branch_id, count(*) AS n, count(*) FILTER (status = 'pending') AS waiting,
         sum(price_total) FILTER (payment_status = 'verified') AS paid
  FROM reservations GROUP BY branch_id),
items AS (
  SELECT branch_id, count(*) AS n, sum(stock) AS units,
         count(*) FILTER (category = 'wood') AS wood, count(*) FILTER (category = 'metal') AS metal
  FROM caskets GROUP BY branch_id),
pages AS (SELECT branch_id, count(*) AS n FROM memorials GROUP BY branch_id)
SELECT branches.id, branches.name, branches.status,
       ifnull(bookings.n, 0)::BIGINT AS reservations, ifnull(waiting, 0)::BIGINT AS pending,
       ifnull(items.n, 0)::BIGINT AS caskets, ifnull(units, 0)::BIGINT AS totalStock,
       ifnull(pages.n, 0)::BIGINT AS memorials, ifnull(paid, 0)::DECIMAL(22,2) AS revenue,
       ifnull(wood, 0)::BIGINT AS wood_count, ifnull(metal, 0)::BIGINT AS metal_count
FROM branches
LEFT JOIN bookings ON bookings.branch_id = branches.id
LEFT JOIN items ON items.branch_id = branches.id
LEFT JOIN pages ON pages.branch_id = branches.id
WHERE branches.id IN (1, 2) ORDER BY branches.id
"""

MONTHLY_COLLECTIONS_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*)::BIGINT AS count,
       sum(price_total)::DECIMAL(22,2) AS revenue, sum(price_advance)::DECIMAL(22,2) AS collected
FROM reservations WHERE created_at >= TIMESTAMP '2026-06-01 00:00:00'
GROUP BY 1 ORDER BY 1
"""

COUNT_BY_SERVICE_TYPE_SQL = """
SELECT min(service_type) AS service_type, count(*)::BIGINT AS count
FROM reservations GROUP BY lower(strip_accents(rtrim(service_type)))
ORDER BY count DESC, service_type NULLS LAST
"""

COUNT_BY_PAYMENT_METHOD_SQL = """
SELECT min(payment_method) AS payment_method, count(*)::BIGINT AS count
FROM reservations GROUP BY lower(strip_accents(rtrim(payment_method)))
ORDER BY count DESC, payment_method NULLS LAST
"""

COUNT_BY_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS count FROM reservations GROUP BY status
"""

RESERVATION_TOTALS_SQL = """
SELECT coalesce(sum(price_total), 0)::DECIMAL(22,2) AS total_revenue,
       coalesce(sum(price_advance), 0)::DECIMAL(22,2) AS total_collected,
       coalesce(sum(price_balance), 0)::DECIMAL(22,2) AS total_outstanding,
       count(*)::BIGINT AS total_reservations
FROM reservations
"""

BRANCH_REVENUE_RANKING_SQL = """
WITH sums AS (
  SELECT branch_id, count(*) AS n, sum(price_total) AS total, sum(price_advance) AS advance
  FROM reservations GROUP BY branch_id)
SELECT name AS branch_name, id AS branch_id, ifnull(n, 0)::BIGINT AS reservations,
       ifnull(total, 0)::DECIMAL(22,2) AS revenue, ifnull(advance, 0)::DECIMAL(22,2) AS collected
FROM branches LEFT JOIN sums ON sums.branch_id = branches.id
ORDER BY revenue DESC, branches.id
"""

BRANCH_STATS_SQL = """
SELECT q.branch_id,
  (SELECT count(*) FROM caskets c WHERE c.branch_id = q.branch_id)::BIGINT AS totalCaskets,
  (SELECT count(*) FROM reservations r WHERE r.branch_id = q.branch_id)::BIGINT AS totalReservations,
  (SELECT count(*) FROM reservations r WHERE r.branch_id = q.branch_id AND r.status = 'pending')::BIGINT
      AS pendingReservations,
  (SELECT count(*) FROM memorials m WHERE m.branch_id = q.branch_id)::BIGINT AS totalMemorials,
  (SELECT count(*) FROM staff_accounts u WHERE u.branch_id = q.branch_id)::BIGINT AS totalUsers,
  (SELECT coalesce(sum(price_total), 0) FROM reservations r WHERE r.branch_id = q.branch_id
     AND r.status IN ('confirmed', 'completed'))::DECIMAL(22,2) AS totalRevenue
FROM (SELECT 1::BIGINT AS branch_id UNION ALL SELECT 2::BIGINT) q ORDER BY q.branch_id
"""

UNREAD_COUNT_SQL = """
SELECT 'superadmin' AS viewer, NULL::BIGINT AS branch_id,
       count(*) FILTER (WHERE status = 'unread' AND sender_role = 'admin')::BIGINT AS unread
FROM inventory_messages
UNION ALL
SELECT 'admin' AS viewer, b.id AS branch_id,
       (SELECT count(*) FROM inventory_messages m WHERE m.status = 'unread'
          AND m.sender_role = 'superadmin' AND m.branch_id = b.id)::BIGINT AS unread
FROM branches b
"""
