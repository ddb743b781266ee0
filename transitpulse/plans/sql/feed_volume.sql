-- Running count of characters received per capture, in line order.
SELECT capture_id, line_no,
       CAST(sum(length(line)) OVER (PARTITION BY capture_id ORDER BY line_no
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS chars_received
FROM sse_lines
