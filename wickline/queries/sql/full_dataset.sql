-- uses: full_table
SELECT * FROM full_table
