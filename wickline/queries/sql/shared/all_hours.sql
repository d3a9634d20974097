-- uses: featured
SELECT * FROM featured WHERE scope = 'all_hours'
