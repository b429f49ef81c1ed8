-- Nulls per column and repeated rows per table.
SELECT table_name, column_name, total_rows, null_count,
    round(1000 * null_count / nullif(total_rows, 0)) / 10 AS null_pct,
    (sum(null_count) OVER (PARTITION BY table_name))::BIGINT AS total_nulls,
    total_rows - distinct_rows AS duplicate_rows
FROM {table_cells}
