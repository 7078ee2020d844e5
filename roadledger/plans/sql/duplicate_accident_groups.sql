WITH RECURSIVE links AS (
    SELECT num_acc, other_num_acc FROM close_accidents UNION ALL SELECT other_num_acc, num_acc FROM close_accidents
), reached (num_acc, origin) AS (
    SELECT DISTINCT num_acc, num_acc FROM links
    UNION
    SELECT other_num_acc, origin FROM reached JOIN links USING (num_acc) WHERE origin < other_num_acc
)
SELECT num_acc, min(origin) AS group_acc, count(*) OVER (PARTITION BY group_acc) AS group_size FROM reached GROUP BY num_acc
