SELECT
    org_code,
    school_year,
    stated_total,
    coalesce(list_sum(pupils), 0)::BIGINT AS grade_sum,
    stated_total - grade_sum AS difference,
    (len([cell FOR cell IN raw_grades IF trim(cell, ' ') <> '']) - list_count(pupils))::INTEGER
        AS unreadable_cells
FROM keyed
WHERE subject = 'enrollment' AND difference <> 0
