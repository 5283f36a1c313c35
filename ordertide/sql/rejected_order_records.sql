SELECT doc_id, order_id, reject_reason, body FROM parsed WHERE reject_reason IS NOT NULL
