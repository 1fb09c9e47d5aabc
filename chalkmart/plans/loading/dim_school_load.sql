SELECT school_key, org_code, org_name, org_type, dist_code, dist_name FROM orgs
