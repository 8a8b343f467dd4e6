SELECT center_id, count(*) AS n_rows,
    rank() OVER (ORDER BY count(*) DESC) - 1 AS rank_falling, rank() OVER (ORDER BY count(*)) - 1 AS rank_rising
FROM treatments WHERE center_id IS NOT NULL
GROUP BY center_id
