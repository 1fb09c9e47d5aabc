SELECT rule_id, sy, org_code, raw_value, bad_value FROM rule_failures
