-- The leaf of each tree that the rows of `examples (id, model_path, features)` reach: the one
-- whose tests they all pass.
WITH RECURSIVE paths AS (
    SELECT *, []::STRUCT(place BIGINT, threshold DOUBLE, is_left BOOLEAN)[] AS tests
    FROM model_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, list_append(tests, {
               place: place, threshold: paths.threshold, is_left: child.node_no = paths.left_no})
    FROM paths JOIN {{model_inputs}} USING (feature)
    JOIN model_nodes AS child USING (model_path, tree_no)
    WHERE child.node_no IN (paths.left_no, paths.right_no)
), leaves AS MATERIALIZED (
    SELECT model_path, tree_no, leaf_value, tests FROM paths WHERE feature = 'leaf'
)
SELECT id, model_path, tree_no, leaf_value
FROM examples JOIN leaves USING (model_path)
WHERE NOT list_contains(
    list_transform(tests, lambda test: (features[test.place] <= test.threshold) = test.is_left),
    false)
