"""Plain SQL statements of what the simpler user-table jobs compute, for checking them.

Written for DuckDB over tables registered under their own names. The
transaction jobs are checked against a one-change-at-a-time model instead.
"""

READ_USER_TABLE_SQL = "SELECT id, name, nickname FROM user_accounts"

FILTER_USERS_SQL = """
SELECT id, name, nickname FROM user_accounts
WHERE name = (SELECT name FROM user_accounts WHERE name IS NOT NULL
              GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
"""

DELETE_USERS_SQL = """
SELECT id, name, nickname FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM user_changes c WHERE c.op = 'delete' AND c.id = u.id)
  AND NOT EXISTS (SELECT 1 FROM user_changes c WHERE c.op = 'delete' AND c.id IS NULL AND c.name = u.name)
"""

UPDATE_USERS_SQL = """
WITH n AS (SELECT id, arg_max(name, change_id) AS name FROM user_changes
           WHERE op = 'update' AND name IS NOT NULL GROUP BY id),
k AS (SELECT id, arg_max(nickname, change_id) AS nickname FROM user_changes
      WHERE op = 'update' AND nickname IS NOT NULL GROUP BY id)
SELECT u.id, coalesce(n.name, u.name) AS name, coalesce(k.nickname, u.nickname) AS nickname
FROM user_accounts u LEFT JOIN n USING (id) LEFT JOIN k USING (id)
"""
