-- uses: budget_contract_exceeds_budget, budget_near_exhaustion, budget_high_variation_pct, contract_amendment_spike, po_open_no_invoice, po_over_invoiced, invoice_overdue_unpaid, invoice_before_po_date, accrual_unreversed_open
SELECT id, rule, category, CAST(n AS INTEGER) AS violation_count,
       CAST(round_even(coalesce(e, 0), 2) AS DECIMAL(12,2)) AS exposure_cr_inr,
       CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END AS status, {as_of} AS run_date
FROM (
  SELECT 1 AS id, 'budget_contract_exceeds_budget' AS rule, 'BUDGET' AS category, count(*) AS n, sum(over_by_cr) AS e FROM budget_contract_exceeds_budget
  UNION ALL
  SELECT 2 AS id, 'budget_near_exhaustion' AS rule, 'BUDGET' AS category, count(*) AS n, sum(total_contract_cr) AS e FROM budget_near_exhaustion
  UNION ALL
  SELECT 3 AS id, 'budget_high_variation_pct' AS rule, 'BUDGET' AS category, count(*) AS n, sum(approved_variations_cr) AS e FROM budget_high_variation_pct
  UNION ALL
  SELECT 4 AS id, 'contract_amendment_spike' AS rule, 'CONTRACT' AS category, count(*) AS n, sum(approved_amendments_cr) AS e FROM contract_amendment_spike
  UNION ALL
  SELECT 5 AS id, 'po_open_no_invoice' AS rule, 'PO' AS category, count(*) AS n, sum(po_amount_cr) AS e FROM po_open_no_invoice
  UNION ALL
  SELECT 6 AS id, 'po_over_invoiced' AS rule, 'PO' AS category, count(*) AS n, sum(over_invoiced_by_cr) AS e FROM po_over_invoiced
  UNION ALL
  SELECT 7 AS id, 'invoice_overdue_unpaid' AS rule, 'INVOICE' AS category, count(*) AS n, sum(invoice_amount_cr) AS e FROM invoice_overdue_unpaid
  UNION ALL
  SELECT 8 AS id, 'invoice_before_po_date' AS rule, 'INVOICE' AS category, count(*) AS n, sum(invoice_amount_cr) AS e FROM invoice_before_po_date
  UNION ALL
  SELECT 9 AS id, 'accrual_unreversed_open' AS rule, 'ACCRUAL' AS category, count(*) AS n, sum(accrued_amount_cr) AS e FROM accrual_unreversed_open
)
