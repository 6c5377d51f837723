WITH inserts AS MATERIALIZED (
    SELECT db_name, tbl_name, row_json, count(*) OVER (PARTITION BY db_name, tbl_name) AS row_count
    FROM change_rows WHERE is_named AND change_type = 'INSERT'
), cells AS (
    SELECT db_name, tbl_name, row_count, f.key AS col_name, f.value ->> '$' AS text
    FROM inserts, json_each(row_json) f
), counted AS (
    SELECT db_name, tbl_name, col_name, row_count, count(text) AS filled, max(length(text))::INT AS longest,
           count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?[0-9]+')) AS bigints,
           count(*) FILTER (regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) AS decimals,
           count(try_cast(text AS TIMESTAMP)) FILTER (
               regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
               AND NOT starts_with(text, '0000')
           ) AS times,
           greatest(1, 95 * count(text)) AS needed
    FROM cells GROUP BY db_name, tbl_name, col_name, row_count
), proposed AS (
    SELECT *, CASE WHEN 100 * bigints >= needed THEN {'name': 'bigint', 'fitting': bigints}
                   WHEN 100 * decimals >= needed THEN {'name': 'decimal', 'fitting': decimals}
                   WHEN 100 * times >= needed THEN {'name': 'datetime', 'fitting': times}
                   ELSE {'name': 'varchar', 'fitting': filled} END AS chosen
    FROM counted
)
SELECT db_name, tbl_name, col_name, chosen.name AS col_type,
       CASE WHEN chosen.name = 'varchar' THEN longest END AS max_length,
       filled = row_count AS is_required, filled - chosen.fitting AS misfit_count,
       source_columns.col_type AS declared_type
FROM proposed LEFT JOIN source_columns USING (db_name, tbl_name, col_name)
