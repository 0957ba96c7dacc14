-- uses: invoiced_months
-- Every split of every project's months, with its error added up month by month.
SELECT project_id, change_month, mean_before, mean_after, unexplained
FROM (
  SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY round(unexplained, 12), change_month) AS place
  FROM (
    SELECT m.project_id, c.month AS change_month, avg(m.y) FILTER (m.month < c.month) AS mean_before, avg(m.y) FILTER (m.month >= c.month) AS mean_after,
           greatest(0, (var_pop(m.y) FILTER (m.month < c.month) * count(*) FILTER (m.month < c.month)
             + var_pop(m.y) FILTER (m.month >= c.month) * count(*) FILTER (m.month >= c.month)) / (var_pop(m.y) * count(*))) AS unexplained
    FROM invoiced_months m JOIN invoiced_months c USING (project_id)
    GROUP BY m.project_id, c.month
    HAVING count(*) >= 12 AND min(m.y) < max(m.y) AND count(*) FILTER (m.month < c.month) >= 3 AND count(*) FILTER (m.month >= c.month) >= 3
  )
)
WHERE place = 1
