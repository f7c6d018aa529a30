WITH sent AS (
    SELECT DISTINCT seq, batch_id, port, epoch_us(sent_at) AS sent FROM item_arrivals
    WHERE item IS NOT NULL AND sent_at IS NOT NULL
), clock AS (
    SELECT batch_id,
           max(max(sent)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM sent GROUP BY batch_id
), lateness AS (
    SELECT unnest([port, NULL]) AS port, greatest(0, earlier - sent) AS delay
    FROM sent JOIN clock USING (batch_id)
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY port) AS n, count(*) OVER (PARTITION BY port ORDER BY delay) AS let_in
    FROM lateness
), asked AS (
    SELECT *, unnest([900, 990, 999, 1000]) AS permille FROM ranked
)
SELECT port, permille, min(delay) AS delay_micros, n, n - min(let_in) AS n_late
FROM asked
WHERE 1000 * let_in >= permille * n
GROUP BY port, permille, n
