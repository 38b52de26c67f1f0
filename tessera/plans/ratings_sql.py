"""DuckDB SQL stating what each ratings analysis returns.

Each constant runs over views named after the tables and is compared with the Spark
result in the test suite.  They restate the rules independently of the DataFrame code.
"""

# Latest listing per movie, trimmed title, genres split on '|' (trimmed, no empties).
_LISTINGS = """
listings AS (
    SELECT movie_id, trim(title) AS title, genres,
           list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)), lambda x: x <> '') AS genre_list
    FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM movies)
    WHERE rn = 1
)"""

# One profile per user: greatest age, then gender, nulls last.
_PROFILES = """
profiles AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY age DESC NULLS LAST, gender DESC NULLS LAST,
                     occupation_id DESC NULLS LAST, zip DESC NULLS LAST) AS rn
        FROM viewers)
    WHERE rn = 1
)"""

_RATED = "rated AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL)"

MOVIE_RATING_SUMMARY = f"""
WITH {_LISTINGS}, {_RATED}
SELECT r.movie_id, coalesce(l.title, 'Unknown') AS title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM rated r LEFT JOIN listings l USING (movie_id)
GROUP BY r.movie_id, l.title
"""

TOP_RATED_MOVIE = f"""
WITH {_LISTINGS}, {_RATED},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM rated GROUP BY movie_id),
winner AS (SELECT * FROM stats WHERE n_ratings >= 6 ORDER BY avg_rating DESC, movie_id ASC LIMIT 1)
SELECT w.movie_id, l.title, w.n_ratings, w.avg_rating FROM winner w JOIN listings l USING (movie_id)
"""

GENRE_RATING_WEIGHTED = f"""
WITH {_LISTINGS}, {_RATED},
labelled AS (
    SELECT unnest(coalesce(l.genre_list, ['Unknown'])) AS genre, r.rating
    FROM rated r LEFT JOIN listings l USING (movie_id))
SELECT genre, avg(rating) AS avg_rating, count(*) AS n_ratings FROM labelled GROUP BY genre
"""

GENRE_RATING_MEAN_OF_MEANS = f"""
WITH {_LISTINGS}, {_RATED},
means AS (SELECT movie_id, avg(rating) AS m FROM rated GROUP BY movie_id),
g AS (SELECT unnest(l.genre_list) AS genre, m FROM means JOIN listings l USING (movie_id))
SELECT genre, avg(m) AS avg_rating, count(*) AS n_movies FROM g GROUP BY genre
"""

MOVIE_GENDER_WIDE = f"""
WITH {_LISTINGS}, {_PROFILES}, {_RATED},
j AS (SELECT r.movie_id, upper(trim(p.gender)) AS g, r.rating
      FROM rated r JOIN profiles p USING (user_id) WHERE upper(trim(p.gender)) IN ('M', 'F')),
agg AS (SELECT movie_id,
               coalesce(avg(rating) FILTER (WHERE g = 'M'), 0.0) AS male_avg,
               coalesce(avg(rating) FILTER (WHERE g = 'F'), 0.0) AS female_avg
        FROM j GROUP BY movie_id)
SELECT a.movie_id, coalesce(l.title, 'Unknown') AS title, a.male_avg, a.female_avg
FROM agg a LEFT JOIN listings l USING (movie_id)
"""

MOVIE_GENDER_LONG = f"""
WITH {_RATED}
SELECT r.movie_id, v.gender, avg(r.rating) AS avg_rating
FROM rated r JOIN viewers v USING (user_id) GROUP BY r.movie_id, v.gender
"""

MOVIE_AGE_WIDE = f"""
WITH {_LISTINGS}, {_PROFILES}, {_RATED},
j AS (SELECT r.movie_id, r.rating,
             CASE WHEN p.age IS NULL THEN NULL WHEN p.age <= 18 THEN '0-18' WHEN p.age <= 35 THEN '18-35'
                  WHEN p.age <= 50 THEN '35-50' ELSE '50+' END AS band
      FROM rated r JOIN profiles p USING (user_id)),
agg AS (SELECT movie_id,
               avg(rating) FILTER (WHERE band = '0-18') AS avg_0_18,
               avg(rating) FILTER (WHERE band = '18-35') AS avg_18_35,
               avg(rating) FILTER (WHERE band = '35-50') AS avg_35_50,
               avg(rating) FILTER (WHERE band = '50+') AS avg_50_plus
        FROM j GROUP BY movie_id)
SELECT coalesce(a.movie_id, l.movie_id) AS movie_id, coalesce(l.title, 'Unknown') AS title,
       a.avg_0_18, a.avg_18_35, a.avg_35_50, a.avg_50_plus
FROM agg a FULL OUTER JOIN listings l ON a.movie_id = l.movie_id
"""

MOVIE_AGE_LONG = f"""
WITH {_RATED}
SELECT r.movie_id,
       CASE WHEN v.age < 18 THEN '<18' WHEN v.age <= 25 THEN '18-25' WHEN v.age <= 35 THEN '26-35'
            WHEN v.age <= 45 THEN '36-45' WHEN v.age <= 55 THEN '46-55' ELSE '56+' END AS age_group,
       avg(r.rating) AS avg_rating
FROM rated r JOIN viewers v USING (user_id) WHERE v.age IS NOT NULL
GROUP BY ALL
"""

OCCUPATION_RATINGS = f"""
WITH {_RATED},
per_occ AS (SELECT v.occupation_id, count(*) AS n, avg(r.rating) AS a
            FROM rated r JOIN viewers v USING (user_id) WHERE v.occupation_id IS NOT NULL
            GROUP BY v.occupation_id)
SELECT o.occupation, p.n AS n_ratings, p.a AS avg_rating FROM per_occ p JOIN occupations o USING (occupation_id)
"""

YEARLY_RATINGS = f"""
WITH {_RATED}
SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM rated WHERE ts IS NOT NULL GROUP BY 1
"""

MOVIE_CATALOG_LATEST = f"""
WITH {_LISTINGS}
SELECT movie_id, title, coalesce(genre_list, []) AS genres,
       CAST(nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) AS release_year
FROM listings
"""

GENRE_YEAR_RATINGS = f"""
WITH {_LISTINGS}, {_RATED},
g AS (SELECT unnest(l.genre_list) AS genre, CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS year, r.rating
      FROM rated r JOIN listings l USING (movie_id) WHERE r.ts IS NOT NULL)
SELECT genre, year, count(*) AS n_ratings, avg(rating) AS avg_rating FROM g GROUP BY genre, year
"""

OCCUPATION_GENDER_RATINGS = f"""
WITH {_PROFILES}, {_RATED}
SELECT o.occupation, upper(trim(p.gender)) AS gender, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM rated r JOIN profiles p USING (user_id) JOIN occupations o ON p.occupation_id = o.occupation_id
GROUP BY ALL
"""

USER_RATING_ACTIVITY = """
SELECT user_id, count(rating) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       to_timestamp(min(ts)) AS first_ts, to_timestamp(max(ts)) AS last_ts
FROM movie_ratings GROUP BY user_id
"""

MOVIE_RATING_HISTOGRAM = """
SELECT movie_id, rating, count(*) AS n FROM movie_ratings WHERE rating IS NOT NULL GROUP BY movie_id, rating
"""

TOP_MOVIES_PER_GENRE = f"""
WITH {_LISTINGS}, {_RATED},
stats AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM rated GROUP BY movie_id
          HAVING count(*) >= 6),
g AS (SELECT unnest(l.genre_list) AS genre, s.movie_id, l.title, s.avg_rating, s.n_ratings
      FROM stats s JOIN listings l USING (movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS rank
      FROM g)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating, n_ratings FROM r WHERE rank <= 10
"""

RATING_DUPLICATES = """
SELECT user_id, movie_id, rating, ts, shard, count(*) AS copies
FROM movie_ratings GROUP BY ALL HAVING count(*) >= 2
"""

UNKNOWN_MOVIE_RATINGS = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

UNRATED_MOVIES = f"""
WITH {_LISTINGS}
SELECT movie_id, title FROM listings
WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings WHERE rating IS NOT NULL)
"""

RELEASE_YEAR_RATINGS = f"""
WITH {_LISTINGS}, {_RATED},
y AS (SELECT movie_id, CAST(nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) AS ry
      FROM listings)
SELECT CAST(floor(ry / 10) * 10 AS INTEGER) AS decade, count(DISTINCT r.movie_id) AS n_movies,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM rated r JOIN y USING (movie_id) WHERE ry IS NOT NULL GROUP BY 1
"""

AGE_BAND_GENRE_RATINGS = f"""
WITH {_LISTINGS}, {_PROFILES}, {_RATED},
j AS (SELECT CASE WHEN p.age < 18 THEN '<18' WHEN p.age <= 25 THEN '18-25' WHEN p.age <= 35 THEN '26-35'
                  WHEN p.age <= 45 THEN '36-45' WHEN p.age <= 55 THEN '46-55' ELSE '56+' END AS age_group,
             unnest(l.genre_list) AS genre, r.rating
      FROM rated r JOIN profiles p USING (user_id) JOIN listings l USING (movie_id)
      WHERE p.age IS NOT NULL)
SELECT age_group, genre, count(*) AS n_ratings, avg(rating) AS avg_rating FROM j GROUP BY ALL
"""

# Per genre, the smallest rating whose cumulative count reaches ceil(p * n).
RATING_QUANTILES_PER_GENRE = f"""
WITH {_LISTINGS}, {_RATED},
g AS (SELECT unnest(l.genre_list) AS genre, r.rating FROM rated r JOIN listings l USING (movie_id)),
hist AS (SELECT genre, rating, count(*) AS c FROM g GROUP BY genre, rating),
cum AS (SELECT genre, rating,
               sum(c) OVER (PARTITION BY genre ORDER BY rating ROWS UNBOUNDED PRECEDING) AS cum,
               CAST(sum(c) OVER (PARTITION BY genre) AS DOUBLE) AS n
        FROM hist)
SELECT genre,
       min(rating) FILTER (WHERE cum >= ceil(n * CAST(0.5 AS DOUBLE))) AS p50,
       min(rating) FILTER (WHERE cum >= ceil(n * CAST(0.9 AS DOUBLE))) AS p90
FROM cum GROUP BY genre
"""

# Iterate to the fixed point: each step keeps pairs whose user and movie still have
# enough pairs; ``changed`` is false on the step that removed nothing.
def k_core_sql(min_user: int, min_movie: int) -> str:
    return f"""
WITH RECURSIVE
pairs AS (SELECT user_id, movie_id, count(*) AS n_rows FROM movie_ratings
          WHERE rating IS NOT NULL GROUP BY user_id, movie_id),
core(step, user_id, movie_id, changed) AS (
    SELECT 0, user_id, movie_id, true FROM pairs
    UNION ALL
    SELECT step + 1, user_id, movie_id, kept < total FROM (
        SELECT *, count(*) OVER () AS total,
               count(*) FILTER (WHERE du >= {min_user} AND dm >= {min_movie}) OVER () AS kept
        FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS du,
                        count(*) OVER (PARTITION BY movie_id) AS dm
              FROM core))
    WHERE changed AND du >= {min_user} AND dm >= {min_movie}
)
SELECT c.user_id, c.movie_id, p.n_rows FROM core c JOIN pairs p USING (user_id, movie_id) WHERE NOT c.changed
"""


RATINGS_K_CORE = k_core_sql(5, 5)
