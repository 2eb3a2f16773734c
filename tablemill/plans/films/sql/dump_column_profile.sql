-- What each raw dump column holds.
WITH cells AS (
    SELECT 'title_basics' AS dump_name, column_name, cell FROM title_basics
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'name_basics' AS dump_name, column_name, cell FROM name_basics
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'title_principals' AS dump_name, column_name, cell FROM title_principals
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'title_crew' AS dump_name, column_name, cell FROM title_crew
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'title_episode' AS dump_name, column_name, cell FROM title_episode
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'title_ratings' AS dump_name, column_name, cell FROM title_ratings
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'title_akas' AS dump_name, column_name, cell FROM title_akas
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT dump_name, column_name, count(*) AS line_count,
    count(*) FILTER (cell IS NULL) AS null_count,
    count(*) FILTER (cell = '\N') AS marker_count,
    count(*) FILTER (cell = '') AS empty_count,
    count(*) FILTER (regexp_matches(cell, '[\x00-\x1f]')) AS control_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell)) AS max_length
FROM cells
GROUP BY dump_name, column_name
