-- Accounts by whether they link to a dataset user with a vector.
SELECT a.id AS account_id, a.dataset_user_id,
       CASE WHEN a.dataset_user_id IS NULL OR a.dataset_user_id = 0 THEN 'unlinked'
            WHEN EXISTS (SELECT 1 FROM user_factors u WHERE u.user_id = a.dataset_user_id) THEN 'vector'
            ELSE 'no_vector' END AS status
FROM accounts a
