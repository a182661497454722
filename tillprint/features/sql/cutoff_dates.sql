-- The twelve cutoffs of the training frame, and today's, each with its calendar feature.
SELECT *, list_avg([(month(cutoff_date + d::INTEGER) IN (9, 10, 11))::INTEGER FOR d IN range(90)])
              AS label_window_peak_share
FROM (
    SELECT 'train' AS split, (DATE '2010-06-01' + to_months(m::INTEGER))::DATE AS cutoff_date
    FROM range(10) AS months (m)
    UNION ALL VALUES ('valid', DATE '2011-06-01'), ('test', DATE '2011-09-01')
    UNION ALL SELECT 'current', max(invoice_date) + 1 FROM fact_line
)
