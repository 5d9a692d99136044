SELECT split, label, count(*) AS n_rows FROM emotion_texts WHERE label IS NOT NULL GROUP BY ALL
