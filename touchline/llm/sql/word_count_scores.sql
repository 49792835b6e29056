WITH tokens AS (SELECT doc_id, unnest(list_append(words, chr(10))) AS token FROM $document_words),
counts AS (SELECT token, count(*) AS c FROM tokens JOIN folds USING (doc_id) WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, n
