-- uses: judged_listings
SELECT DISTINCT symbol FROM judged_listings WHERE verdict = 'kept'
