WITH shares AS (
    SELECT batch_no, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY batch_no, column_name) AS share
    FROM (SELECT batch_no, COLUMNS(* EXCLUDE (batch_no))::VARCHAR FROM raw_rows WHERE batch_no IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
    GROUP BY batch_no, column_name, value
)
SELECT later.batch_no, later.column_name,
       coalesce(fsum(later.share) FILTER (later.value IS NULL), 0) AS null_share,
       coalesce(fsum(later.share) FILTER (yearly.share IS NULL), 0) AS unseen_share,
       fsum(greatest(later.share - coalesce(yearly.share, 0), 0)) AS distance
FROM (FROM shares WHERE batch_no > 0) AS later
LEFT JOIN (FROM shares WHERE batch_no = 0) AS yearly
    ON yearly.column_name = later.column_name AND yearly.value IS NOT DISTINCT FROM later.value
GROUP BY later.batch_no, later.column_name
