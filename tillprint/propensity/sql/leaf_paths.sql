-- Every test on the way to every leaf, with the turn taken and the share of cover that took it.
SELECT leaf_id, leaf_worth, test.feature, test.threshold, test.null_goes_left,
       taken.node_no = 2 * test.node_no AS turns_left, taken.cover / test.cover AS share
FROM (
    SELECT node_id AS leaf_id, leaf_value AS leaf_worth, tree_no,
           node_no >> unnest(range(31))::INTEGER AS node_no
    FROM saved_trees WHERE is_leaf
) AS way
JOIN saved_trees taken USING (tree_no, node_no)
JOIN saved_trees test ON test.tree_no = taken.tree_no AND test.node_no = taken.node_no // 2
