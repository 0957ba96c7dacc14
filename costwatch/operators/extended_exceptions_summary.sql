-- uses: po_exceeds_contract, high_cash_exposure, invalid_records, budget_overrun, over_contracting, accrual_missing_reversal
SELECT id, rule, category, CAST(n AS INTEGER) AS violation_count,
       CAST(round_even(coalesce(e, 0), 2) AS DECIMAL(12,2)) AS exposure_cr_inr,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, {as_of} AS run_date
FROM (
  SELECT 1 AS id, 'po_exceeds_contract' AS rule, 'PO' AS category, count(*) AS n, sum(excess_cr) AS e FROM po_exceeds_contract
  UNION ALL
  SELECT 2 AS id, 'high_cash_exposure' AS rule, 'CASH' AS category, count(*) AS n, sum(projected_cash_need_cr) AS e FROM high_cash_exposure
  UNION ALL
  SELECT 3 AS id, 'invalid_records' AS rule, 'DATA' AS category, count(*) AS n, CAST(NULL AS DECIMAL(38,4)) AS e FROM invalid_records
  UNION ALL
  SELECT 4 AS id, 'budget_overrun' AS rule, 'BUDGET' AS category, count(*) AS n, sum(excess_cr) AS e FROM budget_overrun
  UNION ALL
  SELECT 5 AS id, 'over_contracting' AS rule, 'CONTRACT' AS category, count(*) AS n, sum(excess_cr) AS e FROM over_contracting
  UNION ALL
  SELECT 6 AS id, 'accrual_missing_reversal' AS rule, 'ACCRUAL' AS category, count(*) AS n, sum(accrued_amount_cr) AS e FROM accrual_missing_reversal
)
