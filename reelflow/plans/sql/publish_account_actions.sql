-- Web actions attributed to dataset users: clicks under the linked user or
-- the account, watches of catalog films by linked accounts only.
WITH a AS (
    SELECT x.movie_id, x.action, x.received_at, x.account_id,
           CASE WHEN u.dataset_user_id IS NOT NULL AND u.dataset_user_id <> 0 THEN u.dataset_user_id END AS link
    FROM account_actions x JOIN accounts u ON u.id = x.account_id
)
SELECT CASE WHEN action = 'click' THEN coalesce(link, account_id) ELSE link END AS user_id,
       movie_id, action AS event_type,
       CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS timestamp
FROM a
WHERE (action = 'click' AND movie_id IS NOT NULL AND movie_id <> 0)
   OR (action = 'watch' AND link IS NOT NULL AND movie_id IN (SELECT id FROM films))
