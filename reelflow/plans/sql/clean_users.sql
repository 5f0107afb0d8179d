-- Cleaned account form values with the first failed rule.
WITH t AS (
    SELECT seq, op, set_fields,
           CASE WHEN list_contains(set_fields, 'username') THEN nullif(trim(username, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS username,
           CASE WHEN list_contains(set_fields, 'email') THEN nullif(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS email,
           CASE WHEN list_contains(set_fields, 'gender') THEN nullif(trim(gender, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS gender,
           CASE WHEN list_contains(set_fields, 'age') THEN nullif(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS age_t,
           CASE WHEN list_contains(set_fields, 'occupation') THEN nullif(trim(occupation, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS occ_t,
           CASE WHEN list_contains(set_fields, 'zip') THEN nullif(trim(zip, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS zip,
           CASE WHEN list_contains(set_fields, 'dataset_user_id') THEN nullif(trim(dataset_user_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') END AS ds_t
    FROM account_changes WHERE op IN ('insert', 'register', 'update', 'profile')
), p AS (
    SELECT *,
           nullif(CASE WHEN regexp_full_match(age_t, '[+-]?[0-9]+') THEN TRY_CAST(age_t AS INTEGER) END, 0) AS age,
           CASE WHEN regexp_full_match(occ_t, '[+-]?[0-9]+') THEN TRY_CAST(occ_t AS INTEGER) END AS occupation,
           CASE WHEN regexp_full_match(ds_t, '[+-]?[0-9]+') THEN TRY_CAST(ds_t AS BIGINT) END AS dataset_user_id
    FROM t
), r AS (
    SELECT *, CASE WHEN username IS NULL AND (op IN ('insert', 'register') OR list_contains(set_fields, 'username')) THEN 'username_required'
                   WHEN email IS NULL AND (op IN ('insert', 'register') OR list_contains(set_fields, 'email')) THEN 'email_required'
                   WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN 'email_invalid'
                   WHEN gender IS NOT NULL AND gender NOT IN ('M', 'F') THEN 'gender_invalid'
                   WHEN age < 1 OR age > 120 THEN 'age_out_of_range' END AS reason
    FROM p
)
SELECT seq, op, username, email, gender, age, occupation, zip, dataset_user_id, reason IS NULL AS valid, reason
FROM r
