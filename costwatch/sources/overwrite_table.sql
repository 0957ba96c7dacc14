SELECT 'stg_vendor_invoices' AS target, count(*) AS row_count FROM vendor_invoices
