SELECT project_id, cost_code,
       CAST(coalesce(sum(p), 0) AS DECIMAL(38,2)) AS total_po,
       CAST(coalesce(sum(i), 0) AS DECIMAL(38,2)) AS total_invoiced,
       CAST(coalesce(sum(u), 0) AS DECIMAL(38,2)) AS total_unpaid,
       CAST(coalesce(sum(a), 0) AS DECIMAL(38,2)) AS total_accrued
FROM (
  SELECT project_id, cost_code, po_amount AS p, NULL AS i, NULL AS u, NULL AS a FROM po
  UNION ALL
  SELECT project_id, cost_code, NULL, invoice_amount,
         CASE WHEN payment_status = 'Unpaid' THEN invoice_amount END, NULL FROM vi
  UNION ALL
  SELECT project_id, cost_code, NULL, NULL, NULL, accrued_amount FROM ac
) x
WHERE NOT EXISTS (SELECT 1 FROM bc WHERE bc.project_id = x.project_id AND bc.cost_code = x.cost_code)
GROUP BY project_id, cost_code
