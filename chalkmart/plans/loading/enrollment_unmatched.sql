SELECT count(*) AS enrollment_unmatched FROM stg_enrollment ANTI JOIN orgs USING (org_code)
