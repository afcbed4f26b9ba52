"""Reference SQL for lookups, memorial pages and deletions, as plain DuckDB."""

RECORD_LOOKUP_SQL = """
WITH asked AS (
  SELECT DISTINCT seq, actor_role, actor_branch_id,
    CASE kind WHEN 'reservation_deletion' THEN 'reservations'
              WHEN 'memorial_deletion' THEN 'memorials' ELSE 'caskets' END AS table_name,
    CASE kind WHEN 'reservation_deletion' THEN reservation_id
              WHEN 'memorial_deletion' THEN memorial_id ELSE casket_id END AS row_id
  FROM change_requests
  WHERE kind IN ('reservation_deletion', 'memorial_deletion', 'inclusion_list')),
stored AS (
  SELECT DISTINCT 'reservations' AS table_name, id, branch_id, deceased_name AS title,
         NULL::VARCHAR[] AS features FROM reservations
  UNION ALL SELECT DISTINCT 'memorials', id, branch_id, name, NULL FROM memorials
  UNION ALL SELECT DISTINCT 'caskets', id, branch_id, name,
         CASE WHEN json_type(features) = 'ARRAY' THEN features::JSON::VARCHAR[] END FROM caskets)
SELECT a.table_name, a.seq, a.row_id, s.id IS NOT NULL AS found, s.branch_id, s.title, s.features
FROM asked a
LEFT JOIN stored s ON s.table_name = a.table_name AND s.id = a.row_id
  AND (a.table_name <> 'reservations' OR a.actor_role = 'superadmin'
       OR a.actor_branch_id = s.branch_id)
"""

MEMORIAL_PAGES_SQL = """
SELECT m.id, m.branch_id, m.name, m.born, m.died, m.quote, m.initials, m.candles,
  coalesce(p.photos, []) AS photos, coalesce(t.tributes, []) AS tributes
FROM memorials m
LEFT JOIN (SELECT memorial_id, list({'id': id, 'photo_url': photo_url, 'caption': caption,
                  'uploaded_by': uploaded_by, 'created_at': created_at}
                  ORDER BY created_at NULLS FIRST, id) AS photos
           FROM memorial_photos GROUP BY memorial_id) p ON p.memorial_id = m.id
LEFT JOIN (SELECT memorial_id, list({'id': id, 'author_name': author_name, 'relation': relation,
                  'message': message, 'photo_url': photo_url, 'created_at': created_at}
                  ORDER BY created_at DESC NULLS LAST, id DESC) AS tributes
           FROM memorial_tributes GROUP BY memorial_id) t ON t.memorial_id = m.id
"""

BOOKING_DELETION_SQL = """
WITH gone AS (
  SELECT id FROM reservations WHERE id IN (
    SELECT reservation_id FROM change_requests
    WHERE kind = 'reservation_deletion' AND actor_role IN ('admin', 'superadmin')))
SELECT DISTINCT 'reservations' AS table_name, id AS row_id, 'deleted' AS action FROM gone
UNION ALL
SELECT DISTINCT 'deceased_records', id, 'unlinked' FROM deceased_records
WHERE reservation_id IN (SELECT id FROM gone)
"""

MEMORIAL_DELETION_SQL = """
WITH gone AS (
  SELECT DISTINCT m.id FROM memorials m JOIN change_requests c ON c.memorial_id = m.id
  WHERE c.kind = 'memorial_deletion' AND c.actor_role IN ('admin', 'superadmin'))
SELECT 'memorials' AS table_name, id AS row_id, id AS memorial_id, NULL::VARCHAR AS freed_url
FROM gone
UNION
SELECT 'memorial_photos', id, memorial_id, nullif(photo_url, '') FROM memorial_photos
WHERE memorial_id IN (SELECT id FROM gone)
UNION
SELECT 'memorial_tributes', id, memorial_id, nullif(photo_url, '') FROM memorial_tributes
WHERE memorial_id IN (SELECT id FROM gone)
"""
