-- Display labels of every account.
SELECT id, username, email,
       CASE WHEN gender = 'M' THEN 'Nam' WHEN gender IS NULL OR gender = '' THEN 'N/A' ELSE 'Nữ' END AS gender_label,
       CASE WHEN age IS NULL OR age = 0 THEN 'N/A' ELSE CAST(age AS VARCHAR) END AS age_text,
       coalesce(CAST(occupation AS VARCHAR), 'N/A') AS occupation_text,
       CASE WHEN dataset_user_id IS NOT NULL AND dataset_user_id <> 0 THEN CAST(dataset_user_id AS VARCHAR) END AS dataset_text
FROM accounts
