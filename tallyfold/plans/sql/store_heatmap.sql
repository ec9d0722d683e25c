WITH ranked AS (
    SELECT project_id, left(geohash, 5) AS cell, sum(value_count)::BIGINT AS total, sum(sum_value) AS latency,
        row_number() OVER (PARTITION BY project_id ORDER BY total DESC, cell)::INT AS cell_rank,
        total / sum(total) OVER (PARTITION BY project_id) AS project_share
    FROM partials WHERE metric = 'Latency' AND value_count > 0 AND regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')
    GROUP BY project_id, cell
),
decoded AS (
    SELECT *, list_sum(list_transform(range(5), lambda place:
        (strpos('0123456789bcdefghjkmnpqrstuvwxyz', cell[place + 1]) - 1) << (20 - 5 * place)))::BIGINT AS code
    FROM ranked WHERE cell_rank <= 20
)
SELECT project_id, cell_rank, cell,
    (list_sum(list_transform(range(12), lambda b: ((code >> (2 * b + 1)) & 1) << b))::DOUBLE + 0.5) * 180 / 4096 - 90
        AS latitude,
    (list_sum(list_transform(range(13), lambda b: ((code >> (2 * b)) & 1) << b))::DOUBLE + 0.5) * 360 / 8192 - 180
        AS longitude,
    total AS value_count, latency / total AS avg_latency, project_share
FROM decoded
