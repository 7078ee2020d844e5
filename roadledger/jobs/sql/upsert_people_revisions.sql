SELECT p.* FROM people p
ANTI JOIN latest_revisions r ON p.num_acc = r.num_acc AND p.id_usager IS NOT DISTINCT FROM r.id_usager
UNION ALL
SELECT * EXCLUDE (revision_id, revised_at, op) FROM latest_revisions WHERE op = 'U'
