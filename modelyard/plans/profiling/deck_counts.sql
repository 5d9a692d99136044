WITH decks AS (SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS deck)
SELECT deck, count(passenger_id) AS n_rows, n_rows / nullif(sum(n_rows) OVER (), 0) AS share
FROM decks LEFT JOIN passengers USING (deck)
GROUP BY deck
