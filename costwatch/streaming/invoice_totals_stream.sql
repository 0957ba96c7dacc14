-- uses: invoice_totals
SELECT * FROM invoice_totals
