-- uses: po_totals
SELECT m.project_id, m.project_name, m.location, m.status,
       coalesce(i.spent, 0) AS spent, coalesce(i.unpaid, 0) AS unpaid,
       coalesce(i.overdue, 0) AS overdue, coalesce(p.po_balance, 0) AS po_balance,
       coalesce(a.open_accruals, 0) AS open_accruals,
       coalesce(i.unpaid, 0) + coalesce(p.po_balance, 0) + coalesce(a.open_accruals, 0) AS need
FROM pm m
LEFT JOIN (SELECT project_id,
                  sum(CASE WHEN payment_status = 'Paid' THEN invoice_amount END) AS spent,
                  sum(CASE WHEN payment_status = 'Unpaid' THEN invoice_amount END) AS unpaid,
                  sum(CASE WHEN payment_status = 'Unpaid' AND due_date < {as_of}
                           THEN invoice_amount END) AS overdue
           FROM vi GROUP BY project_id) i ON i.project_id = m.project_id
LEFT JOIN (SELECT project_id, sum(remaining_po_balance) AS po_balance
           FROM po_totals GROUP BY project_id) p ON p.project_id = m.project_id
LEFT JOIN (SELECT project_id, sum(accrued_amount) AS open_accruals
           FROM ac WHERE reversal_month > {as_of} GROUP BY project_id) a
  ON a.project_id = m.project_id
