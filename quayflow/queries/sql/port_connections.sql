WITH RECURSIVE lanes AS (
    SELECT DISTINCT origin_port, destination_port FROM shipments
    WHERE origin_port <> destination_port
),
paths(from_port, to_port, legs) USING KEY (from_port, to_port) AS (
    SELECT origin_port, destination_port, 1 FROM lanes
    UNION ALL
    SELECT DISTINCT p.from_port, destination_port, p.legs + 1
    FROM paths p JOIN lanes ON origin_port = p.to_port
    WHERE p.from_port <> destination_port AND NOT EXISTS (
        FROM recurring.paths known
        WHERE known.from_port = p.from_port AND known.to_port = destination_port)
)
SELECT * FROM paths
