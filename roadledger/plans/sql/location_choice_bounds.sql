WITH choices AS (SELECT DISTINCT num_acc, catr, n_killed FROM lieux JOIN accidents USING (num_acc) JOIN deaths USING (num_acc))
SELECT
    catr,
    sum(if(EXISTS (FROM lieux l WHERE l.num_acc = c.num_acc AND l.catr IS DISTINCT FROM c.catr), 0, n_killed))::BIGINT AS min_tues,
    sum(n_killed)::BIGINT AS max_tues
FROM choices c
GROUP BY catr
