-- A unique name for each segment from its medians relative to everyone's.
SELECT * EXCLUDE (words),
       words || coalesce(' (' || nullif(rank() OVER (PARTITION BY words ORDER BY segment_id), 1) || ')', '')
           AS draft_name
FROM (
    SELECT *, if(recency_ratio >= 2.5, 'Lapsing', if(frequency_ratio >= 2, 'Frequent',
                 if(recency_ratio <= 0.5, 'Recent', 'Occasional')))
              || if(spend_ratio >= 2, ' high-value', if(spend_ratio <= 0.5, ' low-value', ' mid-value'))
              || if(bulk_ratio >= 2, ' bulk buyers', ' buyers') AS words
    FROM (
        SELECT DISTINCT segment_id, segment_name,
               median(recency_days) OVER own / greatest(1, median(recency_days) OVER ()) AS recency_ratio,
               median(frequency_365d) OVER own / greatest(1, median(frequency_365d) OVER ())
                   AS frequency_ratio,
               median(gross_spend_365d) OVER own / greatest(1, median(gross_spend_365d) OVER ())
                   AS spend_ratio,
               median(median_line_quantity) OVER own / greatest(1, median(median_line_quantity) OVER ())
                   AS bulk_ratio
        FROM segment_members
        WINDOW own AS (PARTITION BY segment_id)
    )
)
