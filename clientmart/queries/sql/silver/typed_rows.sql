-- Bronze rows with cleaned text. The typed form of column x is typed_x, null if malformed.
SELECT
    *,
    (source_file_name, source_row_number, load_timestamp, source_file_sha256) AS landing_order,
    CASE WHEN regexp_full_match(COLUMNS('.*_usd|volume_lots'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(COLUMNS('.*_usd|volume_lots') AS DOUBLE))
        THEN TRY_CAST(COLUMNS('.*_usd|volume_lots') AS DOUBLE) END AS "typed_\0",
    CASE WHEN regexp_full_match(COLUMNS('.*_date$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND COLUMNS('.*_date$') >= '0001'
        THEN TRY_CAST(COLUMNS('.*_date$') AS DATE) END AS "typed_\0",
    CASE WHEN regexp_full_match(COLUMNS('.*_at$'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}Z')
        AND COLUMNS('.*_at$') >= '0001'
        THEN TRY_CAST(COLUMNS('.*_at$') AS TIMESTAMP) END AS "typed_\0",
    CASE WHEN regexp_full_match(lsn, '[+-]?[0-9]+') THEN TRY_CAST(lsn AS BIGINT) END AS typed_lsn,
    CASE WHEN regexp_full_match(processing_days, '[+-]?[0-9]+')
        THEN TRY_CAST(processing_days AS INTEGER) END AS typed_processing_days
FROM (
    SELECT
        table_name, source_file_name, source_file_sha256, source_row_number,
        make_timestamp(epoch_us(load_timestamp)) AS load_timestamp,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (
                table_name, source_system, source_file_name, source_file_sha256, source_row_number, load_timestamp)),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS "\0"
    FROM bronze_rows
)
