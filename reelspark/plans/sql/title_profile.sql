-- Per title: count of rows with a real user (id 0 is the anonymous placeholder), mean rating, competition rank by count.
WITH j AS (SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.genres FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
t AS (SELECT title, count(*) FILTER (WHERE user_id <> 0) AS total_ratings, avg(rating) AS mean_rating
      FROM j GROUP BY title)
SELECT title, total_ratings, mean_rating,
       CAST(rank() OVER (ORDER BY total_ratings DESC) AS BIGINT) AS popularity_rank
FROM t
