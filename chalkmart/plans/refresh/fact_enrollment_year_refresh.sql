SELECT
    org_code, school_year, grade_code, enrolled,
    make_timestamp(epoch_us(released_at)) AS released_at
FROM refreshed_enrollment
