-- Accounts whose username or email contain 'LIND', ignoring case.
SELECT id, gender, age, occupation, zip, email, username, dataset_user_id
FROM accounts
WHERE coalesce(lower(username) LIKE '%lind%' ESCAPE '\', false)
   OR coalesce(lower(email) LIKE '%lind%' ESCAPE '\', false)
