-- The cross-table of both groupings. Each customer pairs with the others of its cell, row or column.
SELECT segment_id, rfm_segment, n AS n_customers,
       coalesce((i - a * b / nullif(t, 0)) / nullif((a + b) / 2 - a * b / nullif(t, 0), 0), 1)
           AS adjusted_rand
FROM (
    SELECT *, sum(n * (n - 1) / 2) OVER () AS i, sum(n * (in_row - 1) / 2) OVER () AS a,
           sum(n * (in_column - 1) / 2) OVER () AS b, sum(n * (in_all - 1) / 2) OVER () AS t
    FROM (
        SELECT segment_id, rfm_segment, count(*) AS n, sum(n) OVER (PARTITION BY segment_id) AS in_row,
               sum(n) OVER (PARTITION BY rfm_segment) AS in_column, sum(n) OVER () AS in_all
        FROM segment_assignments JOIN rfm_scores USING (customer_id) GROUP BY segment_id, rfm_segment
    )
)
