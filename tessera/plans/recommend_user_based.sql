-- Latest rating per (user, title); test users have more than 15 ratings and an id divisible by 5,
-- showing their 15 earliest ratings; other users' ratings are training data.
-- Cosine of centred ratings between a test user's shown ratings and training users;
-- 25 nearest training users; scores are similarity-weighted mean ratings.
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
), lc AS (
    SELECT user_id AS u, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM given
), rc AS (
    SELECT user_id AS v, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM train
), nu AS (
    SELECT u, sqrt(sum(c * c)) AS norm FROM lc GROUP BY u
), nv AS (
    SELECT v, sqrt(sum(c * c)) AS norm FROM rc GROUP BY v
), usims AS (
    SELECT a.u, b.v, sum(a.c * b.c) AS dot
    FROM lc a JOIN rc b ON a.item_id = b.item_id AND a.u <> b.v
    GROUP BY a.u, b.v
), usim AS (
    SELECT usims.u, usims.v, CASE WHEN nu.norm > 0 AND nv.norm > 0 THEN dot / (nu.norm * nv.norm) END AS sim
    FROM usims JOIN nu ON nu.u = usims.u JOIN nv ON nv.v = usims.v
), nearest AS (
    SELECT * FROM (
        SELECT u AS user_id, v, sim, row_number() OVER (PARTITION BY u ORDER BY round(sim, 12) DESC, v) AS r
        FROM usim WHERE sim > 0
    ) WHERE r <= 25
), scored AS (
    SELECT n.user_id, t.item_id, sum(n.sim * t.rating) / sum(n.sim) AS score
    FROM nearest n JOIN train t ON t.user_id = n.v
    GROUP BY n.user_id, t.item_id
), unseen AS (
    SELECT s.* FROM scored s
    WHERE NOT EXISTS (SELECT 1 FROM given g WHERE g.user_id = s.user_id AND g.item_id = s.item_id)
), ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rank,
           item_id, score
    FROM unseen
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, CAST(score AS DOUBLE) AS score FROM ranked WHERE rank <= 10
