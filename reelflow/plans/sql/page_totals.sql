-- Films matching 'a' and pages of 20.
WITH hits AS (
    SELECT id FROM films
    WHERE coalesce(lower(title) LIKE '%a%' ESCAPE '\', false) OR coalesce(lower(genres) LIKE '%a%' ESCAPE '\', false)
)
SELECT count(*)::BIGINT AS total, ceil(count(*) / 20.0)::BIGINT AS pages FROM hits
