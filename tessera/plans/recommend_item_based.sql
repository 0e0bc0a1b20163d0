-- Latest rating per (user, title); test users have more than 15 ratings and an id divisible by 5,
-- showing their 15 earliest ratings; other users' ratings are training data.
-- Item cosine on training ratings; 30 neighbours per title; scores from a test user's shown titles.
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
), cen AS (
    SELECT user_id, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM train
), norms AS (
    SELECT item_id, sqrt(sum(c * c)) AS norm, count(*) AS k FROM cen GROUP BY item_id
), pair_sums AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common, sum(a.c * b.c) AS dot,
           covar_pop(a.rating, b.rating) AS cov, stddev_pop(a.rating) AS sa, stddev_pop(b.rating) AS sb
    FROM cen a JOIN cen b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY 1, 2
), sims AS (
    SELECT item_a, item_b, CAST(common AS BIGINT) AS common,
           CASE WHEN na.norm > 0 AND nb.norm > 0 THEN dot / (na.norm * nb.norm) END AS cosine,
           CAST(common AS DOUBLE) / (na.k + nb.k - common) AS jaccard,
           CASE WHEN common >= 2 AND sa > 0 AND sb > 0 THEN cov / (sa * sb) END AS pearson
    FROM pair_sums JOIN norms na ON na.item_id = item_a JOIN norms nb ON nb.item_id = item_b
), directed AS (
    SELECT item_a AS item, item_b AS neighbour, cosine AS sim FROM sims WHERE cosine > 0
    UNION ALL
    SELECT item_b, item_a, cosine FROM sims WHERE cosine > 0
), nbrs AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY item ORDER BY round(sim, 12) DESC, neighbour) AS r FROM directed
    ) WHERE r <= 30
), scored AS (
    SELECT g.user_id, n.item AS item_id, sum(n.sim * g.rating) / sum(n.sim) AS score
    FROM given g JOIN nbrs n ON n.neighbour = g.item_id
    GROUP BY g.user_id, n.item
), unseen AS (
    SELECT s.* FROM scored s
    WHERE NOT EXISTS (SELECT 1 FROM given g WHERE g.user_id = s.user_id AND g.item_id = s.item_id)
), ranked AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rank,
           item_id, score
    FROM unseen
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, CAST(score AS DOUBLE) AS score FROM ranked WHERE rank <= 10
