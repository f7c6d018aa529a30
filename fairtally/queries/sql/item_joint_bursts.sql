WITH sent AS (
    SELECT DISTINCT port, item, sent_at FROM item_arrivals WHERE item IS NOT NULL AND sent_at IS NOT NULL
), marked AS (
    SELECT item, sent_at,
           coalesce(sent_at > lag(sent_at) OVER own + INTERVAL 5 SECOND, true)::INT AS opens,
           coalesce(lead(sent_at) OVER own > sent_at + INTERVAL 5 SECOND, true)::INT AS closes
    FROM sent WINDOW own AS (PARTITION BY port, item ORDER BY sent_at)
), moments AS (
    SELECT item, sent_at, sum(opens) AS opened,
           sum(sum(opens - closes)) OVER (PARTITION BY item ORDER BY sent_at) + sum(closes) AS ports
    FROM marked GROUP BY item, sent_at
), numbered AS (
    SELECT *, count(*) FILTER (ports - opened < 3) OVER (PARTITION BY item ORDER BY sent_at) AS stretch
    FROM moments WHERE ports >= 3
)
SELECT item, min(sent_at) AS first_at, max(sent_at) AS last_at, max(ports)::BIGINT AS peak_ports,
       (arg_min(ports - opened, sent_at) + sum(opened))::BIGINT AS n_bursts
FROM numbered
GROUP BY item, stretch
