-- Monthly invoicing per project from its first invoice to the reporting month, months without invoices included.
SELECT f.project_id, CAST(f.first + to_months(CAST(x.i AS INTEGER)) AS DATE) AS month,
       CAST(coalesce((SELECT sum(invoice_amount) FROM vi WHERE vi.project_id = f.project_id
         AND CAST(date_trunc('month', invoice_date) AS DATE) = CAST(f.first + to_months(CAST(x.i AS INTEGER)) AS DATE)), 0) AS DOUBLE) AS y
FROM (SELECT project_id, min(CAST(date_trunc('month', invoice_date) AS DATE)) AS first
      FROM vi WHERE invoice_amount IS NOT NULL AND invoice_date IS NOT NULL AND project_id IS NOT NULL
        AND CAST(date_trunc('month', invoice_date) AS DATE) <= CAST(date_trunc('month', {as_of}) AS DATE)
      GROUP BY project_id) f,
     LATERAL generate_series(0, datediff('month', f.first, CAST(date_trunc('month', {as_of}) AS DATE))) AS x(i)
