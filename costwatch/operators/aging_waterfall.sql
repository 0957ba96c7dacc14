-- uses: invoice_aging
SELECT b.aging_bucket, b.bucket_order,
       coalesce(a.n, 0) AS invoice_count,
       round(CAST(coalesce(a.amount, 0) AS DECIMAL(30,2)) * 0.0000001, 2) AS amount_cr,
       round(CAST(sum(coalesce(a.amount, 0)) OVER (ORDER BY b.bucket_order) AS DECIMAL(30,2)) * 0.0000001, 2)
         AS running_amount_cr
FROM (VALUES ('Not Yet Due', 1), ('0-30 Days', 2), ('31-60 Days', 3), ('61-90 Days', 4), ('90+ Days', 5))
       AS b(aging_bucket, bucket_order)
LEFT JOIN (SELECT aging_bucket, count(*) AS n, sum(invoice_amount) AS amount
           FROM invoice_aging GROUP BY aging_bucket) a ON a.aging_bucket = b.aging_bucket
