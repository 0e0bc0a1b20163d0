-- Latest rating per (user, title); similarity of every pair of titles with a common rater.
WITH latest AS (
    SELECT DISTINCT ON (user_id, item_id) user_id, item_id, rating, rated_at
    FROM ratings
    ORDER BY user_id, item_id, rated_at DESC, rating DESC
), cen AS (
    SELECT user_id, item_id, rating, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM latest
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
)
SELECT item_a, item_b, common, cosine, jaccard, pearson FROM sims
