-- uses: exceptions_summary
SELECT * FROM exceptions_summary
