-- uses: budget_contract_exceeds_budget, budget_near_exhaustion, budget_high_variation_pct, contract_amendment_spike, po_open_no_invoice, po_over_invoiced, invoice_overdue_unpaid, invoice_before_po_date, accrual_unreversed_open
SELECT 'budget_contract_exceeds_budget' AS rule, project_id || '|' || cost_code AS record_id, project_id, cost_code, CAST(over_by_cr AS DECIMAL(38,4)) AS exposure_cr FROM budget_contract_exceeds_budget
UNION ALL
SELECT 'budget_near_exhaustion' AS rule, project_id || '|' || cost_code AS record_id, project_id, cost_code, CAST(total_contract_cr AS DECIMAL(38,4)) AS exposure_cr FROM budget_near_exhaustion
UNION ALL
SELECT 'budget_high_variation_pct' AS rule, project_id || '|' || cost_code AS record_id, project_id, cost_code, CAST(approved_variations_cr AS DECIMAL(38,4)) AS exposure_cr FROM budget_high_variation_pct
UNION ALL
SELECT 'contract_amendment_spike' AS rule, contract_id AS record_id, project_id, cost_code, CAST(approved_amendments_cr AS DECIMAL(38,4)) AS exposure_cr FROM contract_amendment_spike
UNION ALL
SELECT 'po_open_no_invoice' AS rule, po_number AS record_id, project_id, cost_code, CAST(po_amount_cr AS DECIMAL(38,4)) AS exposure_cr FROM po_open_no_invoice
UNION ALL
SELECT 'po_over_invoiced' AS rule, po_number AS record_id, project_id, cost_code, CAST(over_invoiced_by_cr AS DECIMAL(38,4)) AS exposure_cr FROM po_over_invoiced
UNION ALL
SELECT 'invoice_overdue_unpaid' AS rule, invoice_number AS record_id, project_id, cost_code, CAST(invoice_amount_cr AS DECIMAL(38,4)) AS exposure_cr FROM invoice_overdue_unpaid
UNION ALL
SELECT 'invoice_before_po_date' AS rule, invoice_number AS record_id, project_id, cost_code, CAST(invoice_amount_cr AS DECIMAL(38,4)) AS exposure_cr FROM invoice_before_po_date
UNION ALL
SELECT 'accrual_unreversed_open' AS rule, accrual_id AS record_id, project_id, cost_code, CAST(accrued_amount_cr AS DECIMAL(38,4)) AS exposure_cr FROM accrual_unreversed_open
