-- The trait nodes' children that have a name and a score; place counts from 0.
-- uses: trait_nodes
SELECT
    response_id, slot, place, trait,
    CASE WHEN json_type(child, '$.id') = 'VARCHAR' THEN child ->> '$.id' END AS facet,
    CASE WHEN json_type(child, '$.percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (child ->> '$.percentage')::DOUBLE END AS score
FROM (
    SELECT response_id, slot, trait, unnest(children) AS child, generate_subscripts(children, 1) - 1 AS place
    FROM (SELECT *, json_extract(node, '$.children[*]') AS children FROM trait_nodes)
)
WHERE facet IS NOT NULL AND score IS NOT NULL
