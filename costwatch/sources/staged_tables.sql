-- The six datasets as staged: identifiers trimmed of white space, blank ones NULL.
pm AS (
  SELECT nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         project_name, location, project_type, planned_start_date, planned_end_date,
         revised_end_date, currency, status, total_original_budget
  FROM project_master
),
bc AS (
  SELECT nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         nullif(regexp_replace(cost_code, '^\s+|\s+$', '', 'g'), '') AS cost_code,
         cost_description, original_budget, approved_variations, revised_budget,
         revision_date, revision_reason, cost_category
  FROM budget_cost_codes
),
vc AS (
  SELECT nullif(regexp_replace(contract_id, '^\s+|\s+$', '', 'g'), '') AS contract_id,
         nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         nullif(regexp_replace(cost_code, '^\s+|\s+$', '', 'g'), '') AS cost_code,
         vendor_id, vendor_name, original_contract_value, approved_amendments,
         revised_contract_value, contract_start_date, contract_end_date,
         payment_terms_days, contract_status
  FROM vendor_contracts
),
po AS (
  SELECT nullif(regexp_replace(po_number, '^\s+|\s+$', '', 'g'), '') AS po_number,
         nullif(regexp_replace(contract_id, '^\s+|\s+$', '', 'g'), '') AS contract_id,
         nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         nullif(regexp_replace(cost_code, '^\s+|\s+$', '', 'g'), '') AS cost_code,
         vendor_id, po_amount, po_date, po_status, expected_delivery_date
  FROM purchase_orders
),
vi AS (
  SELECT nullif(regexp_replace(invoice_number, '^\s+|\s+$', '', 'g'), '') AS invoice_number,
         nullif(regexp_replace(po_number, '^\s+|\s+$', '', 'g'), '') AS po_number,
         nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         nullif(regexp_replace(cost_code, '^\s+|\s+$', '', 'g'), '') AS cost_code,
         vendor_id, invoice_amount, invoice_date, payment_status, payment_date, due_date
  FROM vendor_invoices
),
ac AS (
  SELECT nullif(regexp_replace(accrual_id, '^\s+|\s+$', '', 'g'), '') AS accrual_id,
         nullif(regexp_replace(project_id, '^\s+|\s+$', '', 'g'), '') AS project_id,
         nullif(regexp_replace(cost_code, '^\s+|\s+$', '', 'g'), '') AS cost_code,
         vendor_id, accrual_month, accrued_amount, accrual_reason, reversal_month
  FROM accruals
)
