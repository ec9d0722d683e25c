SELECT network,
    CASE WHEN block.size IS NULL THEN 'malformed' WHEN block.latitude IS NULL THEN 'no_point' ELSE 'ok' END AS status,
    first_address, last_address, parent_network
FROM ip4_blocks
LEFT JOIN valid_blocks AS block USING (network)
LEFT JOIN (
    SELECT child.network, arg_min(parent.network, parent.size) AS parent_network
    FROM valid_blocks AS child JOIN valid_blocks AS parent
        ON parent.first_address <= child.first_address AND child.last_address <= parent.last_address
        AND parent.network != child.network
    GROUP BY ALL
) USING (network)
