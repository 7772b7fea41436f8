-- uses: voyage_states
SELECT origin_iata, destination_iata, count(*) AS flights,
    quantile_cont((epoch(sta) - epoch(std)) / 60, 0.5) AS planned_p50,
    quantile_cont((epoch(on_time) - epoch(off_time)) / 60, 0.5) AS block_p50,
    quantile_cont((epoch(on_time) - epoch(off_time)) / 60, 0.9) AS block_p90,
    quantile_cont((epoch(out_time) - epoch(off_time)) / 60, 0.5) AS taxi_out_p50,
    quantile_cont((epoch(on_time) - epoch(down_time)) / 60, 0.5) AS taxi_in_p50
FROM voyage_states
WHERE arr_dep = 'A' AND codeshare = 0 AND origin_iata IS NOT NULL AND destination_iata IS NOT NULL
    AND sta > std AND off_time <= out_time AND out_time < down_time AND down_time <= on_time
GROUP BY ALL
