-- Every account as the API returns it.
SELECT id, gender, age, occupation, zip, email, username, dataset_user_id FROM accounts
