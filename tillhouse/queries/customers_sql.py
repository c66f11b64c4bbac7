"""DuckDB SQL equivalents of the non-model queries in :mod:`tillhouse.queries.customers`."""

from string import ascii_lowercase, ascii_uppercase

USER_IDENTITY_GROUPS = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT user_id,
               nullif(translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '')
                   AS email
        FROM (SELECT user_id, email FROM wh_users UNION ALL SELECT user_id, email FROM user_feed)
        WHERE user_id IS NOT NULL
    ), reached(user_id, smaller_id) AS (
        SELECT user_id, user_id FROM uses
        UNION
        SELECT other.user_id, smaller_id
        FROM reached JOIN uses own USING (user_id) JOIN uses other ON other.email = own.email
        WHERE other.user_id > smaller_id
    ), members AS (
        SELECT user_id, min(smaller_id) AS group_id FROM reached GROUP BY user_id
    )
    SELECT user_id, group_id, group_size, email_count
    FROM members JOIN (
        SELECT group_id, count(DISTINCT user_id) AS group_size, count(DISTINCT email) AS email_count
        FROM members JOIN uses USING (user_id) GROUP BY group_id
    ) USING (group_id)
"""
