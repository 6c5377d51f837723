WITH updates AS (
    SELECT id, row_json,
           row_number() OVER (ORDER BY updatetime NULLS FIRST, batch_no, file_name, line_no) AS place
    FROM waiting_lines
    WHERE stage_key = 'shop-members-UPDATE' AND id IS NOT NULL
), last_mentions AS (
    SELECT id,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'name')) AS with_name,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'age')) AS with_age,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'city')) AS with_city,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'tier')) AS with_tier,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'parent_id')) AS with_parent_id,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'createtime')) AS with_createtime,
           arg_max(row_json, place) FILTER (json_exists(row_json, 'updatetime')) AS with_updatetime
    FROM updates
    GROUP BY id
)
SELECT id,
       if(with_name IS NULL, name, with_name ->> 'name') AS name,
       if(with_age IS NULL, age, with_age ->> 'age') AS age,
       if(with_city IS NULL, city, with_city ->> 'city') AS city,
       if(with_tier IS NULL, tier, with_tier ->> 'tier') AS tier,
       if(with_parent_id IS NULL, parent_id, with_parent_id ->> 'parent_id') AS parent_id,
       if(with_createtime IS NULL, createtime, with_createtime ->> 'createtime') AS createtime,
       if(with_updatetime IS NULL, updatetime, with_updatetime ->> 'updatetime') AS updatetime
FROM ods_members FULL JOIN last_mentions USING (id)
