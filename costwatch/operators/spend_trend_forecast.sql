-- Brute force: materialise every month of each project's history, then fit with regr_slope.
SELECT s.project_id, CAST(s.last_month + to_months(k + 1) AS DATE) AS month,
       s.a + s.b * (s.n + k) AS forecast_amount
FROM (
  SELECT project_id, max(month) AS last_month, count(*) AS n,
         regr_intercept(y, t) AS a, regr_slope(y, t) AS b
  FROM (
    SELECT g.project_id, g.month, CAST(g.t AS DOUBLE) AS t, CAST(coalesce(m.y, 0) AS DOUBLE) AS y
    FROM (
      SELECT f.project_id, CAST(f.first + to_months(CAST(x.i AS INTEGER)) AS DATE) AS month, x.i AS t
      FROM (SELECT project_id, min(CAST(date_trunc('month', invoice_date) AS DATE)) AS first
            FROM vi WHERE invoice_amount IS NOT NULL AND invoice_date IS NOT NULL AND project_id IS NOT NULL
              AND CAST(date_trunc('month', invoice_date) AS DATE) <= CAST(date_trunc('month', {as_of}) AS DATE)
            GROUP BY project_id) f,
           LATERAL generate_series(0, datediff('month', f.first, CAST(date_trunc('month', {as_of}) AS DATE))) AS x(i)
    ) g
    LEFT JOIN (SELECT project_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(invoice_amount) AS y
               FROM vi WHERE invoice_amount IS NOT NULL AND invoice_date IS NOT NULL AND project_id IS NOT NULL
               GROUP BY 1, 2) m
      ON m.project_id = g.project_id AND m.month = g.month
  )
  GROUP BY project_id
  HAVING count(*) >= 6
) s, LATERAL generate_series(0, 5) AS h(k)
