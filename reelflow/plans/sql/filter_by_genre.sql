-- Films whose genres text contains 'sci-fi' as a substring, ignoring case.
SELECT id, title, genres FROM films WHERE contains(lower(genres), 'sci-fi')
