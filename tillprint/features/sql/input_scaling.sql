-- Clipping limits, fill value and scale of each input, from the training split.
WITH clipped AS (
    SELECT feature, quantile_cont(damped, 0.01) OVER peers AS low,
           quantile_cont(damped, 0.99) OVER peers AS high,
           if(damped IS NULL, NULL, least(greatest(damped, low), high)) AS inside
    FROM feature_values WHERE split = 'train'
    WINDOW peers AS (PARTITION BY feature)
)
SELECT feature, coalesce(c.low, 0) AS low, coalesce(c.high, 0) AS high, fill,
       avg(coalesce(inside, fill)) AS mean,
       if(c.low < c.high, stddev_pop(coalesce(inside, fill)), 1) AS std
FROM (SELECT *, coalesce(median(inside) OVER (PARTITION BY feature), 0) AS fill FROM clipped) c
GROUP BY feature, c.low, c.high, fill
