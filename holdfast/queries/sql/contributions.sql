-- The Shapley values of `examples (id, model_path, features)`, from their definition: a sum over
-- all coalitions of the features on each leaf's path. A coalition and a pattern are bit sets.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT * FROM model_nodes LEFT JOIN {{model_inputs}} USING (feature)
    WHERE model_path IN (SELECT model_path FROM examples)
), leaves AS MATERIALIZED (
    SELECT row_number() OVER () AS leaf, * FROM nodes WHERE feature = 'leaf'
), climb (leaf, model_path, tree_no, node_no, cover, place, above, up_to, share) AS (
    SELECT leaf, model_path, tree_no, node_no, cover, place, NULL::DOUBLE, NULL::DOUBLE, 1e0
    FROM leaves
    UNION ALL
    SELECT leaf, model_path, tree_no, parent.node_no, parent.cover, parent.place,
           if(climb.node_no = right_no, threshold, '-inf'::DOUBLE),
           if(climb.node_no = left_no, threshold, 'inf'::DOUBLE), climb.cover / parent.cover
    FROM climb JOIN nodes AS parent USING (model_path, tree_no)
    WHERE climb.node_no IN (left_no, right_no)
), tests AS MATERIALIZED (
    SELECT model_path, leaf, place, max(above) AS above, min(up_to) AS up_to,
           product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY place) - 1) AS flag,
           count(*) OVER (PARTITION BY leaf) AS players
    FROM climb WHERE place IS NOT NULL GROUP BY model_path, leaf, place
), worths AS MATERIALIZED (
    SELECT leaf, pattern, coalition,
           product(if(coalition & flag > 0, (pattern & flag > 0)::DOUBLE, share)) AS worth
    FROM (SELECT *, unnest(range(1 << players)) AS coalition
          FROM (SELECT *, unnest(range(1 << players)) AS pattern FROM tests))
    GROUP BY ALL
), credits AS (
    SELECT leaf, pattern, tests.place,
           sum(leaf_value * (joined.worth - absent.worth) / factorial(players::INTEGER)
               * factorial(bit_count(absent.coalition))
               * factorial((players - bit_count(absent.coalition) - 1)::INTEGER)) AS credit
    FROM tests JOIN leaves USING (leaf) JOIN worths AS absent USING (leaf)
    JOIN worths AS joined USING (leaf, pattern)
    WHERE absent.coalition & flag = 0 AND joined.coalition = absent.coalition + flag
    GROUP BY ALL
), patterns AS (
    SELECT id, leaf,
           bit_or(if(features[place] > above AND features[place] <= up_to, flag, 0)) AS pattern
    FROM examples JOIN tests USING (model_path) GROUP BY ALL
), totals AS (
    SELECT id, place, sum(credit) AS total FROM patterns JOIN credits USING (leaf, pattern)
    GROUP BY ALL
), cells AS (
    SELECT id, unnest(features) AS feature_value, generate_subscripts(features, 1) AS place
    FROM examples
)
SELECT id, feature, place, feature_value, coalesce(total, 0) AS shap_value,
       row_number() OVER (PARTITION BY id ORDER BY abs(shap_value) DESC, place)::INTEGER
           AS factor_rank
FROM cells JOIN {{model_inputs}} USING (place) LEFT JOIN totals USING (id, place)
