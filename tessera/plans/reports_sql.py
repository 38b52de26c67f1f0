"""DuckDB SQL for the text reports.

Means are rounded half up in integer arithmetic from the exact sum and count; the
ratings are half points, so twice a sum is an integer.
"""

from tessera.plans.ratings_sql import _LISTINGS, _PROFILES, _RATED


def _fmt(total: str, n: str, d: int) -> str:
    """Text of total / n with d decimals, half up, for non-negative half-point totals."""
    scale = 10**d
    r = f"((CAST(round({total} * 2) AS HUGEINT) * {scale} + {n}) // (2 * {n}))"
    return f"printf('%d.%0{d}d', {r} // {scale}, {r} % {scale})"


MOVIE_RATING_REPORT = f"""
WITH {_LISTINGS}, {_RATED},
t AS (SELECT r.movie_id, coalesce(l.title, 'Unknown') AS title, sum(r.rating) AS s, count(*) AS n
      FROM rated r LEFT JOIN listings l USING (movie_id) GROUP BY r.movie_id, l.title)
SELECT movie_id, title || chr(9) || '    Average rating: ' || {_fmt('s', 'n', 1)} ||
       ' (Total ratings: ' || CAST(n AS VARCHAR) || ')' AS line
FROM t
"""

GENRE_RATING_REPORT = f"""
WITH {_LISTINGS}, {_RATED},
g AS (SELECT unnest(coalesce(l.genre_list, ['Unknown'])) AS genre, r.rating
      FROM rated r LEFT JOIN listings l USING (movie_id)),
t AS (SELECT genre, sum(rating) AS s, count(*) AS n FROM g GROUP BY genre)
SELECT genre, genre || chr(9) || 'Avg: ' || {_fmt('s', 'n', 2)} || ', Count: ' || CAST(n AS VARCHAR) AS line FROM t
"""

MOVIE_GENDER_REPORT = f"""
WITH {_LISTINGS}, {_PROFILES}, {_RATED},
j AS (SELECT r.movie_id, upper(trim(p.gender)) AS g, r.rating
      FROM rated r JOIN profiles p USING (user_id) WHERE upper(trim(p.gender)) IN ('M', 'F')),
t AS (SELECT movie_id,
             sum(rating) FILTER (WHERE g = 'M') AS ms, count(*) FILTER (WHERE g = 'M') AS mn,
             sum(rating) FILTER (WHERE g = 'F') AS fs, count(*) FILTER (WHERE g = 'F') AS fn
      FROM j GROUP BY movie_id)
SELECT t.movie_id, coalesce(l.title, 'Unknown') || chr(9) ||
       'Male: ' || CASE WHEN mn > 0 THEN {_fmt('ms', 'mn', 2)} ELSE '0.00' END ||
       ', Female: ' || CASE WHEN fn > 0 THEN {_fmt('fs', 'fn', 2)} ELSE '0.00' END AS line
FROM t LEFT JOIN listings l USING (movie_id)
"""


def _band(label: str) -> str:
    s = f"sum(rating) FILTER (WHERE band = '{label}')"
    n = f"count(*) FILTER (WHERE band = '{label}')"
    return f"CASE WHEN {n} > 0 THEN {_fmt(s, n, 2)} ELSE 'NA' END"


MOVIE_AGE_REPORT = f"""
WITH {_LISTINGS}, {_PROFILES}, {_RATED},
j AS (SELECT r.movie_id, r.rating,
             CASE WHEN p.age IS NULL THEN NULL WHEN p.age <= 18 THEN '0-18' WHEN p.age <= 35 THEN '18-35'
                  WHEN p.age <= 50 THEN '35-50' ELSE '50+' END AS band
      FROM rated r JOIN profiles p USING (user_id)),
t AS (SELECT movie_id, '0-18: ' || {_band('0-18')} || ', 18-35: ' || {_band('18-35')} ||
             ', 35-50: ' || {_band('35-50')} || ', 50+: ' || {_band('50+')} AS bands
      FROM j GROUP BY movie_id)
SELECT coalesce(t.movie_id, l.movie_id) AS movie_id,
       coalesce(l.title, 'Unknown') || chr(9) || coalesce(t.bands, '0-18: NA, 18-35: NA, 35-50: NA, 50+: NA') AS line
FROM t FULL OUTER JOIN listings l ON t.movie_id = l.movie_id
"""

TOP_RATED_MOVIE_SENTENCE = f"""
WITH {_LISTINGS}, {_RATED},
stats AS (SELECT movie_id, count(*) AS n, sum(rating) AS s, avg(rating) AS a FROM rated GROUP BY movie_id),
winner AS (SELECT * FROM stats WHERE n >= 5 ORDER BY a DESC, movie_id ASC LIMIT 1)
SELECT w.movie_id, l.title || ' is the highest rated movie with an average rating of ' || {_fmt('w.s', 'w.n', 2)} ||
       ' among movies with at least 5 ratings.' AS line
FROM winner w JOIN listings l USING (movie_id)
"""
