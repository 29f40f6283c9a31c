-- No shortest route has as many moves as there are blocks.
-- needs: block_visits, block_transitions
WITH RECURSIVE blocks AS (
    SELECT DISTINCT block FROM block_visits
), onward (block, hops) AS (
    SELECT block, 0 FROM blocks WHERE block = 'Bienvenida'
    UNION
    SELECT to_block, hops + 1 FROM onward JOIN block_transitions ON from_block = block
    WHERE hops < (SELECT count(*) FROM blocks)
), back (block, hops) AS (
    SELECT block, 0 FROM blocks WHERE block = 'Despedida'
    UNION
    SELECT from_block, hops + 1 FROM back JOIN block_transitions ON to_block = block
    WHERE hops < (SELECT count(*) FROM blocks)
)
SELECT block,
       (SELECT min(hops) FROM onward WHERE onward.block = blocks.block) AS hops_from_entry,
       (SELECT min(hops) FROM back WHERE back.block = blocks.block) AS hops_to_exit
FROM blocks
