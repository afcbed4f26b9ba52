"""Reference SQL for counters, read receipts, logins and data checks, as
plain DuckDB over views named like the tables, with the scheduled
parameters written in."""

from parlour.sources.schemas import ALL_TABLES, BUSINESS_TABLES, FOREIGN_KEYS, UNIQUE_TEXT_KEYS

CANDLE_TOTALS_SQL = """
SELECT m.id AS memorial_id, (m.candles + coalesce(e.n, 0))::BIGINT AS candles
FROM memorials m
LEFT JOIN (SELECT memorial_id, count(DISTINCT event_id) AS n FROM candle_events
           GROUP BY memorial_id) e ON e.memorial_id = m.id
"""

_MARKED = """
SELECT *, CASE
    WHEN sender_role = 'admin' AND created_at <= TIMESTAMP '2026-06-01 00:00:00' THEN 'read'
    WHEN sender_role = 'superadmin' AND branch_id = 2
         AND created_at <= TIMESTAMP '2026-09-01 00:00:00' THEN 'read'
    ELSE status END AS new_status
FROM inventory_messages
"""

MARK_READ_SQL = f"SELECT id, new_status AS status FROM ({_MARKED})"

UNREAD_AFTER_RECEIPTS_SQL = f"""
WITH m AS ({_MARKED})
SELECT 'superadmin' AS viewer, NULL::BIGINT AS branch_id,
       count(*) FILTER (WHERE new_status = 'unread' AND sender_role = 'admin')::BIGINT AS unread
FROM m
UNION ALL
SELECT 'admin' AS viewer, b.id AS branch_id,
       (SELECT count(*) FROM m WHERE m.new_status = 'unread' AND m.sender_role = 'superadmin'
          AND m.branch_id = b.id)::BIGINT AS unread
FROM branches b
"""

LAST_LOGIN_REFRESH_SQL = """
SELECT s.id,
  CASE WHEN l.latest IS NULL THEN s.last_login WHEN s.last_login IS NULL THEN l.latest
       ELSE greatest(s.last_login, l.latest) END AS last_login
FROM staff_accounts s
LEFT JOIN (SELECT lower(strip_accents(rtrim("user"))) AS k, max(created_at) AS latest
           FROM audit_log WHERE action = 'LOGIN' AND "user" IS NOT NULL GROUP BY 1) l
  ON l.k = lower(strip_accents(rtrim(s.username)))
"""


def _key_check_sql() -> str:
    parts = []
    for table in BUSINESS_TABLES:
        parts.append(f"""SELECT '{table}' AS table_name, id AS row_id, 'duplicate_id' AS rule
FROM {table} WHERE id IN (SELECT id FROM {table} GROUP BY id HAVING count(*) > 1)""")
        for column in UNIQUE_TEXT_KEYS.get(table, []):
            key = f"lower(strip_accents(rtrim({column})))"
            parts.append(f"""SELECT '{table}', id, 'duplicate_{column}' FROM {table}
WHERE {key} IN (SELECT {key} FROM {table} WHERE {column} IS NOT NULL
                GROUP BY 1 HAVING count(*) > 1)""")
    for child, column, parent in FOREIGN_KEYS:
        parts.append(f"""SELECT '{child}', id, 'orphan_{column}' FROM {child}
WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)""")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


KEY_AND_REFERENCE_CHECK_SQL = _key_check_sql()

TABLE_LOAD_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in ALL_TABLES)
