-- uses: invoice_overdue_unpaid
SELECT 'invoice_overdue_unpaid' AS rule, 'INVOICE' AS category, CAST(count(*) AS INTEGER) AS violation_count,
       CAST(round_even(coalesce(sum(invoice_amount_cr), 0), 2) AS DECIMAL(12,2)) AS exposure_cr_inr,
       CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS status, {as_of} AS run_date
FROM invoice_overdue_unpaid
