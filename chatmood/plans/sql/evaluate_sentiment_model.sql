SELECT label, least(floor(confidence::DOUBLE * 10), 9)::INT AS band, count(*) AS n_examples,
  count(*) FILTER (verdict = label) AS n_correct, n_correct / n_examples AS accuracy,
  avg(confidence) AS avg_confidence
FROM labeled_messages JOIN text_scores USING (message)
WHERE verdict IN ('POSITIVE', 'NEGATIVE')
GROUP BY label, band
