-- uses: answers
WITH RECURSIVE nodes (response_id, node_path, depth, parent, node) AS (
    SELECT response_id, '0', 0, NULL::JSON, doc -> '$.tree' FROM answers
    UNION ALL
    SELECT
        response_id, node_path || '.' || (generate_subscripts(children, 1) - 1), depth + 1,
        node -> '$.id', unnest(children)
    FROM (SELECT *, json_extract(node, '$.children[*]') AS children FROM nodes)
)
SELECT
    response_id, node_path, depth,
    CASE WHEN json_type(node, '$.id') = 'VARCHAR' THEN node ->> '$.id' END AS node_id,
    CASE WHEN json_type(parent, '$') = 'VARCHAR' THEN parent ->> '$' END AS parent_id,
    CASE WHEN json_type(node, '$.percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (node ->> '$.percentage')::DOUBLE END AS percentage,
    NOT list_contains(json_type(node, '$.children[*]'), 'OBJECT') AS is_leaf
FROM nodes
WHERE json_type(node) = 'OBJECT'
