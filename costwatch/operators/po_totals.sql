SELECT p.project_id, p.cost_code,
       count(*) AS po_count,
       sum(p.po_amount) AS total_po,
       coalesce(sum(coalesce(i.invoiced, 0)), 0) AS total_invoiced_against_po,
       sum(p.po_amount) - coalesce(sum(coalesce(i.invoiced, 0)), 0) AS remaining_po_balance
FROM po p
LEFT JOIN (SELECT po_number, sum(invoice_amount) AS invoiced
           FROM vi WHERE po_number IS NOT NULL GROUP BY po_number) i
  ON i.po_number = p.po_number
GROUP BY p.project_id, p.cost_code
