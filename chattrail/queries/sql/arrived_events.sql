-- Every event with the block that was known when it arrived.
-- needs: full_events, stream_late_arrival_blocks
SELECT e.* REPLACE (a.active_block AS active_block)
FROM full_events AS e JOIN stream_late_arrival_blocks AS a USING (source_file, line_no)
