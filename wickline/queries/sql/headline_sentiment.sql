-- uses: headline_tones
SELECT * FROM headline_tones
