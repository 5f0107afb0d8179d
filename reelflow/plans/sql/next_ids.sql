-- Next free key of the accounts and films tables.
SELECT 'accounts' AS table_name, (coalesce(max(id), 0) + 1)::BIGINT AS next_id FROM accounts
UNION ALL
SELECT 'films', (coalesce(max(id), 0) + 1)::BIGINT FROM films
