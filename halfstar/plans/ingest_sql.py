"""DuckDB reference queries for the jobs in `ingest`."""

from halfstar.plans.common_sql import MOVIE_ENTRIES, RATING_FIELDS

NUMBERED_LINES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line
FROM rating_lines
"""

_NUMBERED_ENTRIES = f"""
{MOVIE_ENTRIES},
origins AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
    FROM movie_lines),
numbered_entries AS (
    SELECT movie_id, file_name, line_no, title, genres
    FROM movie_entries JOIN origins USING (line_id) WHERE movie_id IS NOT NULL)"""

LATEST_ENTRIES = f"""
WITH {_NUMBERED_ENTRIES}
SELECT movie_id, title, genres, file_name, line_no FROM numbered_entries
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY file_name DESC, line_no DESC) = 1
"""

CATALOGUE_HISTORY = f"""
WITH {_NUMBERED_ENTRIES},
steps AS (
    SELECT *, lag(title) OVER in_order AS old_title, lag(genres) OVER in_order AS old_genres
    FROM numbered_entries WINDOW in_order AS (PARTITION BY movie_id ORDER BY file_name, line_no))
SELECT *, CASE WHEN old_title IS NULL THEN 'new' WHEN title = old_title THEN 'genres'
               WHEN genres = old_genres THEN 'title' ELSE 'both' END AS change
FROM steps WHERE title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres
"""

NUMBERED_REJECTED_LINES = f"""
WITH {RATING_FIELDS}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
       line, reason
FROM rating_fields QUALIFY reason IS NOT NULL
"""

# Assumes each archive is stored in the directory as <archive_id>.zip.
DUPLICATE_ARCHIVES = """
SELECT name AS file_name, octet_length(content) AS length,
       min(name) OVER (PARTITION BY content) AS copy_of
FROM (SELECT archive_id || '.zip' AS name, content FROM rating_archives)
WHERE octet_length(content) > 0 QUALIFY copy_of <> name
"""

REJECTED_LINES = f"""
WITH {RATING_FIELDS}
SELECT line_id, file_name, line, reason FROM rating_fields WHERE reason IS NOT NULL
"""

ENRICHED_RATINGS = """
SELECT user_id, r.movie_id, rating, rated_at, title, genres
FROM ratings r LEFT JOIN movies USING (movie_id)
"""
