WITH RECURSIVE
ipv4 AS (
    SELECT text, list_reduce(TRY_CAST(string_split(text, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS address
    FROM (SELECT ip_address AS text FROM app_events UNION SELECT split_part(network, '/', 1) FROM ip4_blocks)
    WHERE regexp_full_match(text, '(0|[1-9]\d{0,2})(\.(0|[1-9]\d{0,2})){3}')
        AND list_max(TRY_CAST(string_split(text, '.') AS BIGINT[])) <= 255
),
valid_blocks AS (
    SELECT network, address AS first_address, address + size - 1 AS last_address, size,
        CASE WHEN has_point THEN latitude END AS latitude, CASE WHEN has_point THEN longitude END AS longitude
    FROM (
        SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS has_point,
            CASE WHEN regexp_full_match(network, '[^/]*/([12]?\d|3[0-2])')
                THEN 1::BIGINT << (32 - split_part(network, '/', 2)::INT) END AS size
        FROM ip4_blocks
    ) JOIN ipv4 ON text = split_part(network, '/', 1)
    WHERE address % size = 0
),
address_blocks AS (
    SELECT text AS ip_address, network, latitude AS block_latitude, longitude AS block_longitude
    FROM ipv4 JOIN valid_blocks ON address BETWEEN first_address AND last_address
    WHERE text IN (SELECT ip_address FROM app_events)
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY size) = 1
),
feed AS (
    SELECT *, arrived_at::DATE AS arrival_day, date_trunc('minute', arrived_at) AS batch_start,
        date_trunc('hour', event_time) + to_minutes(minute(event_time) // 5 * 5) AS bucket_start,
        CASE WHEN isfinite(event_value) THEN event_value END AS amount,
        coalesce(project_id IN (SELECT project_id FROM projects), false) AS configured,
        coalesce(geolocation.latitude BETWEEN -90 AND 90 AND geolocation.longitude BETWEEN -180 AND 180, false)
            AS has_coordinates
    FROM (
        SELECT *, CASE
            WHEN regexp_matches(event_date, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND NOT starts_with(event_date, '0000')
            THEN TRY_CAST(left(event_date, 19) AS TIMESTAMP) END AS event_time
        FROM app_events
    )
),
bisection(latitude, longitude, step, south, west, code) AS (
    SELECT *, 0, -90::DOUBLE, -180::DOUBLE, 0::BIGINT FROM (
        SELECT geolocation.latitude, geolocation.longitude FROM feed WHERE has_coordinates
        UNION SELECT block_latitude, block_longitude FROM address_blocks WHERE block_latitude IS NOT NULL
    )
    UNION ALL
    SELECT latitude, longitude, step + 1,
        if(latitude >= equator, equator, south), if(longitude >= meridian, meridian, west),
        4 * code + 2 * (longitude >= meridian)::INT + (latitude >= equator)::INT
    FROM (SELECT *, south + 90 / 2 ** step AS equator, west + 180 / 2 ** step AS meridian FROM bisection)
    WHERE step < 20
),
cells AS (
    SELECT latitude, longitude, array_to_string(list_transform(range(8), lambda place:
        '0123456789bcdefghjkmnpqrstuvwxyz'[1 + ((code >> (35 - 5 * place)) & 31)]), '') AS cell
    FROM bisection WHERE step = 20
),
located AS (
    SELECT feed.*, network, block_latitude, block_longitude, own.cell AS own_cell, block.cell AS block_cell,
        coalesce(own.cell, block.cell) AS cell
    FROM feed
    LEFT JOIN address_blocks USING (ip_address)
    LEFT JOIN cells AS own ON own.latitude = geolocation.latitude AND own.longitude = geolocation.longitude
    LEFT JOIN cells AS block ON block.latitude = block_latitude AND block.longitude = block_longitude
),
metadata_texts AS (
    SELECT event_id, entry.meta_key, entry.meta_value,
        regexp_replace(regexp_replace(entry.meta_value, '^[\x00-\x20]+', ''), '[dDfF]?[\x00-\x20]*$', '') AS bare,
        regexp_extract(bare, '^([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)$',
            ['sign', 'whole', 'fraction', 'exponent']) AS hex
    FROM (SELECT event_id, unnest(metadata) AS entry, generate_subscripts(metadata, 1) AS place FROM app_events)
    WHERE entry.meta_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, entry.meta_key ORDER BY place DESC) = 1
),
metadata_values AS (
    SELECT event_id, meta_key, meta_value, CASE WHEN isfinite(number) THEN number END AS number
    FROM (
        SELECT *, CASE
            WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(bare AS DOUBLE)
            ELSE if(hex.sign = '-', -1, 1) * TRY_CAST('0x' || hex.whole || hex.fraction AS BIGINT)
                * 2 ** (TRY_CAST(hex.exponent AS DOUBLE) - 4 * length(hex.fraction)) END AS number
        FROM metadata_texts
    )
),
plausible AS (
    SELECT *, max(event_time) OVER (
        ORDER BY batch_start RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS newest_before
    FROM feed WHERE project_id IS NOT NULL AND event_time <= arrived_at
),
checked_store AS (
    SELECT * REPLACE (
        if(isfinite(min_value), min_value, NULL) AS min_value, if(isfinite(max_value), max_value, NULL) AS max_value,
        if(isfinite(avg_value), avg_value, NULL) AS avg_value, if(isfinite(sum_value), sum_value, NULL) AS sum_value
    ) FROM stored_rollups
),
partials AS (SELECT DISTINCT * EXCLUDE (row_id) FROM checked_store),
hourly_latency AS (
    SELECT hours.project_id, hour_start, coalesce(sum(value_count), 0)::BIGINT AS value_count,
        max(max_value) AS max_value, sum(sum_value) AS sum_value
    FROM (
        SELECT project_id, unnest((
            SELECT generate_series(date_trunc('hour', min(batch_start)), max(batch_start), INTERVAL 1 HOUR)
            FROM partials
        )) AS hour_start
        FROM (SELECT DISTINCT project_id FROM partials)
    ) AS hours
    LEFT JOIN partials ON partials.project_id = hours.project_id
        AND date_trunc('hour', bucket_start) = hour_start AND metric = 'Latency'
    GROUP BY ALL
)
