SELECT c.contract_id, c.revised_contract_value,
       coalesce(p.po_count, 0) AS po_count,
       CAST(coalesce(p.total_po, 0) AS DECIMAL(38,2)) AS total_po,
       CAST(coalesce(p.total_invoiced, 0) AS DECIMAL(38,2)) AS total_invoiced,
       CAST(c.revised_contract_value - coalesce(p.total_po, 0) AS DECIMAL(38,2)) AS uncommitted,
       CAST(coalesce(p.total_po, 0) - coalesce(p.total_invoiced, 0) AS DECIMAL(38,2)) AS unbilled
FROM vc c
LEFT JOIN (SELECT x.contract_id, count(*) AS po_count, sum(x.po_amount) AS total_po,
                  sum(i.invoiced) AS total_invoiced
           FROM po x
           LEFT JOIN (SELECT po_number, sum(invoice_amount) AS invoiced FROM vi GROUP BY po_number) i
             ON i.po_number = x.po_number
           GROUP BY x.contract_id) p ON p.contract_id = c.contract_id
