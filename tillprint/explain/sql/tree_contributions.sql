-- Shapley values by their definition: a weighted sum over all subsets of each leaf's features.
WITH patterns AS (
    SELECT customer_id, leaf_id, leaf_worth, list(feature ORDER BY feature) AS players,
           list(share ORDER BY feature) AS if_unknown,
           list(follows::INTEGER ORDER BY feature) AS if_known
    FROM path_agreements GROUP BY ALL
), subsets AS (
    SELECT *, len(players) AS m, unnest(range(1 << len(players))) AS subset
    FROM (SELECT DISTINCT ON (leaf_id, if_known) * EXCLUDE (customer_id) FROM patterns)
), credits AS (
    SELECT leaf_id, if_known, players[i + 1] AS feature,
           sum(if(is_in = 1, worth, -worth) * gamma(bit_count(subset) - is_in + 1)
               * gamma(m - bit_count(subset) + is_in) / gamma(m + 1)) AS credit
    FROM (
        SELECT *, subset >> i & 1 AS is_in
        FROM (
            SELECT *, unnest(range(m)) AS i,
                   leaf_worth * list_product([if(subset >> j & 1 = 1, if_known[j + 1], if_unknown[j + 1])
                                              FOR j IN range(m)]) AS worth
            FROM subsets
        )
    )
    GROUP BY ALL
)
SELECT customer_id, feature, value AS feature_value, coalesce(total, 0) AS contribution,
       (SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM saved_trees leaf JOIN saved_trees root USING (tree_no)
        WHERE leaf.is_leaf AND root.node_no = 1) AS base_value
FROM feature_values
LEFT JOIN (
    SELECT customer_id, feature, sum(credit) AS total
    FROM patterns JOIN credits USING (leaf_id, if_known) GROUP BY ALL
) USING (customer_id, feature)
WHERE split = 'current'
