SELECT load_timestamp, global_duns, raw_data.transactionDetail.inLanguage AS in_language,
    raw_data.transactionDetail.transactionID AS transaction_id,
    raw_data.transactionDetail.transactionTimestamp AS transaction_timestamp
FROM valid_trees
