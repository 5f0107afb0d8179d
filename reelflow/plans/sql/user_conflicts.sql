-- New-account requests whose username or email is already taken.
WITH reqs AS (
    SELECT seq, op,
           nullif(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS username,
           nullif(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS email
    FROM account_changes WHERE op IN ('insert', 'register')
)
SELECT seq, op,
       CASE WHEN op = 'insert'
            THEN coalesce(username IN (SELECT username FROM accounts WHERE username IS NOT NULL), false) END AS username_taken,
       coalesce(email IN (SELECT email FROM accounts WHERE email IS NOT NULL), false) AS email_taken
FROM reqs
