-- How well probabilities matched outcomes, per model and cutoff.
SELECT model_name, scoring_cutoff, count(*) AS n, avg(y) AS prevalence, avg(p) AS mean_predicted,
       avg((p - y) ** 2) AS brier, avg(-ln(if(y = 1, p, 1 - p))) AS log_loss, avg(abs(bin_gap)) AS ece
FROM (
    SELECT *, avg(y - p) OVER (PARTITION BY model_name, scoring_cutoff, floor(10 * p)) AS bin_gap
    FROM (SELECT *, least(greatest(score, 0.000001), 0.999999) AS p FROM scored_rows)
)
GROUP BY ALL
