SELECT client_id, max(lsn) AS lsn,
    make_timestamp(epoch_us(arg_max(effective_at, lsn))) AS effective_at,
    (arg_max(op, lsn) = 'delete')::INTEGER AS is_deleted,
    arg_max(COLUMNS(* EXCLUDE (lsn, op, client_id, effective_at)), lsn) AS "\0"
FROM wide_client_cdc
GROUP BY client_id
