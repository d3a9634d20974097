WITH titles AS (SELECT DISTINCT headline_id, title FROM headlines),
tokens AS (SELECT headline_id, lower(unnest(regexp_extract_all(title, '\pL+'))) AS token FROM titles)
SELECT headline_id, count(token)::INT AS n_words, count(score)::INT AS n_matched, coalesce(avg(score), 0) AS sentiment
FROM titles LEFT JOIN tokens USING (headline_id) LEFT JOIN sentiment_words ON word = token
GROUP BY headline_id
