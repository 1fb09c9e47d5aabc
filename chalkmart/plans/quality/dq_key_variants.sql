WITH spellings AS (
    SELECT
        column_name,
        cell AS variant,
        translate(rtrim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS folded,
        count(*) AS row_count
    FROM staged_cells
    WHERE column_name IN ('org_code', 'stu_grp', 'attend_period', 'jobclass_cat', 'jobclass')
    GROUP BY ALL
),
favourites AS (
    SELECT column_name, folded, first(variant ORDER BY row_count DESC, variant) AS preferred
    FROM spellings GROUP BY ALL HAVING count(*) > 1
)
SELECT column_name, variant, folded, preferred, row_count
FROM spellings JOIN favourites USING (column_name, folded)
