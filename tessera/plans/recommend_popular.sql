-- Latest rating per (user, title); test users have more than 15 ratings and an id divisible by 5,
-- showing their 15 earliest ratings; other users' ratings are training data.
-- Ten most-rated training titles per test user, unseen ones only.
WITH latest AS (
    SELECT DISTINCT ON (user_id, item_id) user_id, item_id, rating, rated_at
    FROM ratings
    ORDER BY user_id, item_id, rated_at DESC, rating DESC
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           row_number() OVER (PARTITION BY user_id ORDER BY rated_at, item_id) AS pos
    FROM latest
), split AS (
    SELECT user_id, item_id, rating,
           CASE WHEN NOT (n > 15 AND user_id % 5 = 0) THEN 'train' WHEN pos <= 15 THEN 'given' ELSE 'hidden' END AS role
    FROM counted
), train AS (
    SELECT * FROM split WHERE role = 'train'
), given AS (
    SELECT * FROM split WHERE role = 'given'
), pop AS (
    SELECT item_id, count(DISTINCT user_id) AS score FROM train GROUP BY item_id
), scored AS (
    SELECT u.user_id, p.item_id, p.score FROM (SELECT DISTINCT user_id FROM given) u, pop p
), unseen AS (
    SELECT s.* FROM scored s
    WHERE NOT EXISTS (SELECT 1 FROM given g WHERE g.user_id = s.user_id AND g.item_id = s.item_id)
), ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rank,
           item_id, score
    FROM unseen
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, CAST(score AS DOUBLE) AS score FROM ranked WHERE rank <= 10
