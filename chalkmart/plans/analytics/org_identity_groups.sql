WITH RECURSIVE sightings AS (
    SELECT DISTINCT
        org_code,
        ltrim(trim(org_code, ' '), '0') AS bare_code,
        dist_code,
        translate(trim(org_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS name
    FROM staged WHERE subject <> 'expenditures' AND trim(org_code, ' ') <> ''
),
links(one, other) AS (
    SELECT a.org_code, b.org_code FROM sightings AS a JOIN sightings AS b USING (bare_code)
    UNION
    SELECT a.org_code, b.org_code FROM sightings AS a JOIN sightings AS b USING (dist_code, name)
    WHERE name <> ''
),
reachable(org_code, member) AS (
    SELECT one, other FROM links
    UNION
    SELECT org_code, other FROM reachable JOIN links ON one = member
)
SELECT org_code, min(member) AS group_code, count(*) AS group_size FROM reachable GROUP BY org_code
