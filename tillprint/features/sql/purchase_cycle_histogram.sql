-- Today's repeat customers by their median gap, in sixty bins.
SELECT bin_no::INTEGER AS bin_no, start + span * bin_no / 60 AS bin_start,
       start + span * (bin_no + 1) / 60 AS bin_end,
       len([c FOR c IN cycles IF least(floor((c - start) * 60 / span), 59) = bin_no]) AS customers,
       pct_within_90d, median_cycle_days
FROM (
    SELECT list(capped) AS cycles, min(capped) - if(min(capped) = max(capped), 0.5, 0) AS start,
           coalesce(nullif(max(capped) - min(capped), 0), 1) AS span,
           100 * avg((median_gap_days <= 90)::INTEGER) AS pct_within_90d,
           median(median_gap_days) AS median_cycle_days, unnest(range(60)) AS bin_no
    FROM (SELECT *, least(median_gap_days, 365) AS capped FROM current_snapshot)
    WHERE median_gap_days IS NOT NULL
    HAVING count(*) > 0
)
