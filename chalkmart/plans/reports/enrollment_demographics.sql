WITH cells AS (
    SELECT org_code, school_year, to_json(keyed) AS cells, whole, fraction, unnest([
        'aian', 'as', 'baa', 'hl', 'mnhl', 'nhpi', 'wh', 'fe', 'ma', 'nb',
        'el', 'flne', 'hn', 'li', 'ecd', 'swd'
    ]) AS prefix
    FROM keyed WHERE subject = 'enrollment'
)
SELECT
    org_code,
    school_year,
    upper(prefix) AS group_code,
    TRY_CAST(regexp_extract(replace(cells ->> (prefix || '_cnt'), ',', ''), whole, 1) AS INTEGER)
        AS pupils,
    TRY_CAST(
        regexp_extract(replace(cells ->> (prefix || '_pct'), '%', ''), fraction, 1) AS DECIMAL(5, 2)
    ) AS pct
FROM cells
WHERE pupils IS NOT NULL OR pct IS NOT NULL
