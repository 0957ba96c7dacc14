SELECT project_id, age_band, count(*) AS accrual_count,
       CAST(coalesce(sum(accrued_amount), 0) AS DECIMAL(38,2)) AS accrued_amount,
       count(*) FILTER (WHERE reversal_month IS NULL) AS without_reversal
FROM (SELECT *, CASE WHEN accrual_month IS NULL THEN 'unknown'
                     WHEN datediff('month', date_trunc('month', accrual_month), date_trunc('month', {as_of})) <= 2 THEN '0-2 months'
                     WHEN datediff('month', date_trunc('month', accrual_month), date_trunc('month', {as_of})) <= 5 THEN '3-5 months'
                     ELSE '6+ months' END AS age_band
      FROM ac
      WHERE (reversal_month IS NULL OR reversal_month > {as_of}))
GROUP BY project_id, age_band
