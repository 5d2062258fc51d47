SELECT DISTINCT genre, regexp_replace(genre, '[^\p{L}\p{Nd}_\-]', '_', 'g') AS genre_key
FROM search_pages
