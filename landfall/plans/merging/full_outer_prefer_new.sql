SELECT coalesce(e.id::VARCHAR, m.id) AS id, coalesce(e.name, m.name) AS name,
       coalesce(e.age::VARCHAR, m.age) AS age, coalesce(e.city, m.city) AS city,
       coalesce(e.tier, m.tier) AS tier,
       CASE WHEN e.id IS NULL THEN 'old' WHEN m.id IS NULL THEN 'new' ELSE 'both' END AS found_in
FROM ods_members m FULL JOIN member_export e ON m.id = e.id::VARCHAR
