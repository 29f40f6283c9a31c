-- needs: full_events, stream_late_arrival_blocks
SELECT dia_real, count(*) AS event_count,
       count(*) FILTER (settled.active_block != arrived.active_block) AS misplaced_events,
       count(int_status) AS calls,
       count(int_status) FILTER (settled.active_block != arrived.active_block) AS misplaced_calls
FROM full_events AS settled JOIN stream_late_arrival_blocks AS arrived USING (source_file, line_no)
GROUP BY dia_real
