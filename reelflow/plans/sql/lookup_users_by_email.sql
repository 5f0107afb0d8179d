SELECT id, gender, age, occupation, zip, email, username, dataset_user_id
FROM accounts
WHERE email IN (SELECT email FROM sign_ins WHERE email IS NOT NULL)
