-- uses: exceptions_summary
SELECT count(*) FILTER (WHERE status = 'PASS') AS passed,
       count(*) FILTER (WHERE status = 'FAIL') AS failed,
       CAST(coalesce(sum(exposure_cr_inr) FILTER (WHERE status = 'FAIL'), 0) AS DECIMAL(38,2)) AS total_exposure_cr
FROM exceptions_summary
