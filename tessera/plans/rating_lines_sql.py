"""DuckDB SQL stating what the rating-line parser returns, used to test it."""

# Trim characters with code 32 or below from both ends of a text.
_TRIM = r"regexp_replace({}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"

_CLASSIFIED = f"""
classified AS (
  SELECT file, line_no, line, f,
         CASE WHEN body = '' THEN 'blank'
              WHEN len(f) < 4 THEN 'short'
              WHEN NOT regexp_full_match({_TRIM.format('f[3]')}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                   THEN 'bad_rating'
         END AS reason
  FROM (SELECT *, string_split(body, ',') AS f
        FROM (SELECT *, {_TRIM.format('line')} AS body FROM rating_lines))
)
"""

RATING_LINES_PARSE = f"""
WITH {_CLASSIFIED}
SELECT file, line_no, {_TRIM.format('f[1]')} AS user_id, {_TRIM.format('f[2]')} AS movie_id,
       CAST({_TRIM.format('f[3]')} AS DOUBLE) AS rating,
       CASE WHEN regexp_full_match({_TRIM.format('f[4]')}, '[+-]?[0-9]+')
            THEN TRY_CAST({_TRIM.format('f[4]')} AS BIGINT) END AS ts
FROM classified WHERE reason IS NULL
"""

RATING_LINES_REJECTS = f"""
WITH {_CLASSIFIED}
SELECT file, line_no, line, reason FROM classified WHERE reason IS NOT NULL
"""
