SELECT *
FROM ods_members
ANTI JOIN (SELECT id FROM waiting_lines WHERE stage_key = 'shop-members-UPDATE') USING (id)
